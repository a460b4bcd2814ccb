"""Test phrase matching against a brute-force search, and notices with word substitutions, insertions and deletions."""

import re
from random import Random

import pytest

from patronage.errors import InvalidParameters
from patronage.llm import queries
from patronage.llm.filters.license_templates import TEMPLATES, LicenseTemplate
from patronage.llm.filters.licenses import CHUNK_WORDS, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_column_by_key, data_dir, write_parquet

LICENSE_PHRASES = {
    "cc-by": b"cc by",
    "gpl": b"general public license",
    "reserved": b"all rights reserved",
}
PHRASE_TOKENS = {label: phrase.split() for label, phrase in LICENSE_PHRASES.items()}


def reference_license_matches(text: str | None) -> list:
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    matches = [
        (n, label)
        for n in range(len(words))
        for label, p in PHRASE_TOKENS.items()
        if words[n : n + len(p)] == p
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return [
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    ]


def test_query_finds_all_phrase_occurrences(spark, tmp_path):
    sample = collect_column_by_key(
        queries.read_table(spark, data_dir("sf0.001"), "documents"), "text", "doc_id"
    )
    texts = [
        *sample.values(),
        *EDGE_CASE_TEXTS,
        "CC",
        "BY",
        "cc by",
        "cc cc_BY-cc by by",
        "ALL rights",
        "reserved",
    ]
    texts += ["cc byé"]
    texts += [
        prose(Random(0), CHUNK_WORDS + shift) + " All Rights\nReserved"
        for shift in (-3, -2, -1, 0)
    ]
    texts += [
        "general public license, " * 3000,
        prose(Random(1), 50_000) + " CC BY-NC 4.0",
    ]
    write_parquet(
        tmp_path / "documents.parquet", "doc_id bigint, text string", enumerate(texts)
    )

    actual = collect_by_key(queries.license_findings(spark, str(tmp_path)), "doc_id")
    assert len(actual) == len(texts)
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        assert list(row.values())[1:6] == reference_license_matches(text)
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert (row["score"] > 0) == bool(row["labels"])
    assert actual[len(texts) - 1]["labels"] == "cc-by,cc-by-nc"


def test_neighbouring_diagonals_merge_into_one_verified_span(spark):
    words = [f"t{n}" for n in range(20)]
    notices = [
        words,
        [*words[:10], "put", "in", *words[10:]],
        [*words[:6], *words[8:]],
        [*words[:5], "changed", *words[6:12], "added", *words[12:]],
        words[:15],
        [*words[10:], *words[:10]],
        [*words[:10], *["far"] * 30, *words[10:]],
        words + words,
    ]
    df = documents(
        spark, [" ".join(["before", *notice, "after"]) for notice in notices]
    )
    actual = collect_column_by_key(
        scan_licenses(df, [LicenseTemplate("own", " ".join(words))]),
        "matches",
        "doc_id",
    )
    spans = [
        [(m["first_word"], m["last_word"], m["similarity"]) for m in actual[n]]
        for n in range(len(notices))
    ]
    assert spans == [
        [(1, 20, 1)],
        [(1, 22, 20 / 22)],
        [(1, 18, 18 / 20)],
        [(1, 21, 19 / 21)],
        [],
        [],
        [],
        [(1, 20, 1), (21, 40, 1)],
    ]


def reference_max_similarity(words: list[str], template: list[str]) -> float:
    """Return the maximum similarity over all spans, using the standard longest common subsequence (LCS) table."""
    best = 0.0
    for start in range(len(words)):
        row = [0] * (len(template) + 1)
        for length, word in enumerate(words[start:], 1):
            prev_row, row = row, [0]
            for pos, template_word in enumerate(template):
                row.append(
                    prev_row[pos] + 1
                    if word == template_word
                    else max(row[-1], prev_row[pos + 1])
                )
            best = max(best, row[-1] / max(len(template), length))
    return best


def perturb_template(rng: Random, template: list[str]) -> list[str]:
    words = list(template)
    for _ in range(rng.randrange(9)):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = rng.choice(
            [[], ["other"], [rng.choice(template)]]
        )
    return [*rng.choices(template, k=3), *words, *rng.choices(template, k=3)]


def test_similarity_is_maximum_over_all_spans(spark):
    rng = Random(0)
    template = prose(rng, 30, vocabulary=25).split()
    notices = [perturb_template(rng, template) for _ in range(200)]
    texts = [
        " ".join(["filler"] * rng.randrange(CHUNK_WORDS - 40, CHUNK_WORDS) + words)
        for words in notices
    ]
    scanned_df = scan_licenses(
        documents(spark, texts), [LicenseTemplate("own", " ".join(template))]
    )
    for doc_id, matches in collect_column_by_key(
        scanned_df, "matches", "doc_id"
    ).items():
        best = reference_max_similarity(notices[doc_id], template)
        assert [match["similarity"] for match in matches] == [best] * (best >= 0.8)


def test_repeated_fragments_do_not_mask_matches(spark):
    words = [f"t{n}" for n in range(20)]
    fragments = words[:5] * 2000
    notice = [*words[:5], "changed", *words[6:]]
    df = documents(
        spark,
        [" ".join(fragments), " ".join([*fragments, *notice, *fragments, *notice])],
    )
    actual = collect_column_by_key(
        scan_licenses(df, [LicenseTemplate("own", " ".join(words))]),
        "matches",
        "doc_id",
    )
    assert actual[0] == []
    assert [(match["first_word"], match["similarity"]) for match in actual[1]] == [
        (10_000, 0.95),
        (20_020, 0.95),
    ]


def test_supports_full_license_text_as_template(spark):
    words = prose(Random(0), 1000, vocabulary=300).split()
    notice = ["changed" if pos % 10 == 2 else word for pos, word in enumerate(words)]
    df = documents(
        spark, [" ".join(["before", *notice, "after"]), " ".join(words[:700])]
    )
    actual = collect_column_by_key(
        scan_licenses(df, [LicenseTemplate("own", " ".join(words))]),
        "matches",
        "doc_id",
    )
    assert [
        (match["first_word"], match["last_word"], match["similarity"])
        for match in actual[0]
    ] == [(1, 1000, 0.9)]
    assert actual[1] == []


def test_every_template_matches_its_own_text(spark):
    actual = collect_column_by_key(
        scan_licenses(documents(spark, [f"/* {t.text} */" for t in TEMPLATES])),
        "matches",
        "doc_id",
    )
    for template_id in range(len(TEMPLATES)):
        assert [
            m["similarity"] for m in actual[template_id] if m["template"] == template_id
        ] == [1]


def test_scan_handles_edge_case_inputs(spark):
    df = documents(spark, [(1, "cc by"), (1, "cc by"), (2, None), (None, "cc by")])
    actual = collect_by_key(
        scan_licenses(
            with_conflicting_columns(df, "template", "gram", "matches", "n_words")
        ),
        "doc_id",
    )
    assert {
        doc_id: (row["n_words"], len(row["matches"])) for doc_id, row in actual.items()
    } == {1: (2, 1), 2: (0, 0)}
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(InvalidParameters):
        scan_licenses(df, [LicenseTemplate("blank", "...")])
