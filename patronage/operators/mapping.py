"""Map source columns to the canonical eight-column transaction schema."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType

from patronage.errors import InvalidParameters
from patronage.functions.conversion import (
    TIME_TYPES,
    with_pushdown_barrier,
    to_decimal,
    to_float,
    to_time,
)
from patronage.functions.text import column_named
from patronage.session import use_utc

# Columns of the canonical transaction schema.
TRANSACTION_COLUMNS = (
    "track_id",
    "organization",
    "amount",
    "tranx_date",
    "product",
    "orders",
    "country",
    "customer_type",
)
REQUIRED_COLUMNS = ("track_id", "tranx_date", "amount")
# When mapped, these become additional grouping keys for customer metrics and the segment table.
DIMENSIONS = ("product", "country", "customer_type")


def _raise_if_any(message: str, names: Iterable[object]) -> None:
    if formatted_names := ", ".join(map(repr, names)):
        raise InvalidParameters(f"column map: {message}: {formatted_names}")


def _find_duplicates(names: Iterable[str]) -> list[str]:
    return [name for name, count in Counter(names).items() if count > 1]


@dataclass(frozen=True)
class ColumnMap:
    """Mapping from source columns to canonical transaction columns.

    Source names are case-sensitive unless ``any_case`` is set. ``lenient_times`` accepts any timestamp that Spark
    can cast, rather than only ISO 8601 strings.
    """

    targets: Mapping[str, str]
    lenient_times: bool = False
    any_case: bool = False

    def __post_init__(self) -> None:
        targets = list(self.targets.values())
        _raise_if_any(
            "unknown target",
            (name for name in targets if name not in TRANSACTION_COLUMNS),
        )
        _raise_if_any("target mapped twice", _find_duplicates(targets))
        _raise_if_any(
            "required target missing",
            (name for name in REQUIRED_COLUMNS if name not in targets),
        )

    @classmethod
    def from_json(cls, text: str | None) -> ColumnMap:
        try:
            pairs = json.loads(text or "", object_pairs_hook=tuple)
        except (ValueError, RecursionError) as error:
            raise InvalidParameters(f"column map: not valid JSON: {error}") from error
        if not isinstance(pairs, tuple):
            raise InvalidParameters("column map: not a JSON object")
        _raise_if_any(
            "source column named twice", _find_duplicates(source for source, _ in pairs)
        )
        return cls(dict(pairs))

    def to_json(self) -> str:
        return json.dumps(dict(self.targets), sort_keys=True)

    def plus(self, **targets: str) -> ColumnMap:
        """Return a copy with additional mappings, e.g. ``column_map.plus(sku="product")``."""
        return replace(self, targets={**self.targets, **targets})

    @property
    def sources(self) -> dict[str, str]:
        """The source column for each mapped target, in canonical column order."""
        by_target = {target: source for source, target in self.targets.items()}
        return {
            target: by_target[target]
            for target in TRANSACTION_COLUMNS
            if target in by_target
        }

    @property
    def dimensions(self) -> tuple[str, ...]:
        return tuple(name for name in DIMENSIONS if name in self.sources)

    def check(self, source: DataFrame) -> None:
        """Raise ``InvalidParameters`` if a mapped column is missing from the source. Only reads the schema."""
        self.names_in(source)

    def names_in(self, source: DataFrame) -> dict[str, str]:
        """Resolve ``sources`` to the exact column names in the source schema."""
        columns = source.columns
        resolved = {}
        missing = []
        for target, name in self.sources.items():
            matches = [
                column for column in columns if column.casefold() == name.casefold()
            ]
            if name in matches or (self.any_case and len(matches) == 1):
                resolved[target] = name if name in matches else matches[0]
            else:
                missing.append(
                    repr(name)
                    + (
                        f" (the source has {', '.join(map(repr, matches))})"
                        if matches
                        else ""
                    )
                )
        if missing:
            raise InvalidParameters(
                f"column map: unknown source column: {', '.join(missing)}"
            )
        return resolved

    def expressions(
        self,
        source: DataFrame,
        *,
        exact_money: bool = False,
        lenient_times: bool = False,
        integer_ids: bool = False,
    ) -> dict[str, Column]:
        """Build an expression for each mapped target that casts its source column to the target type.

        ``exact_money`` casts amounts to decimals instead of 32-bit floats, and ``lenient_times`` accepts any
        timestamp that Spark can cast. ``integer_ids`` preserves integer IDs, which are cheaper to group and
        shuffle; the metrics output uses string IDs either way.
        """
        use_utc(source.sparkSession)
        exprs = {}
        for target, name in self.names_in(source).items():
            source_col = column_named(name)
            source_type = source.schema[name].dataType
            if target == "tranx_date":
                exprs[target] = to_time(
                    source_col, source_type, lenient=lenient_times or self.lenient_times
                )
            elif target == "amount" and exact_money:
                exprs[target] = to_decimal(source_col, source_type)
            elif target in ("amount", "orders"):
                exprs[target] = to_float(source_col, source_type)
            elif (
                target == "track_id"
                and integer_ids
                and isinstance(source_type, IntegralType)
            ):
                exprs[target] = source_col
            else:
                exprs[target] = source_col.cast("string")
        return exprs

    def apply(
        self, source: DataFrame, *, keep: Sequence[str] = (), **cast_options: bool
    ) -> DataFrame:
        """Select the source columns in ``keep``, followed by the typed transaction columns. See ``expressions``."""
        exprs = self.expressions(source, **cast_options)
        if not isinstance(
            source.schema[self.names_in(source)["tranx_date"]].dataType, TIME_TYPES
        ):
            source = source.select(
                "*", with_pushdown_barrier({"_parsed_time": exprs["tranx_date"]})
            )
            exprs["tranx_date"] = col("_parsed_time")
        return source.select(
            *map(column_named, keep),
            *(expr.alias(name) for name, expr in exprs.items()),
        )
