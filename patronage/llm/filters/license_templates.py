"""Text templates used for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license label, its reference text, and the minimum fraction of its words that a passage must match in order."""

    label: str
    text: str
    min_similarity: float = 0.8


# Phrases that require an exact word-for-word match.
BASE_PHRASES = (
    LicenseTemplate("cc-by", "CC BY", 1.0),
    LicenseTemplate("gpl", "General Public License", 1.0),
    LicenseTemplate("reserved", "All rights reserved", 1.0),
)

# Common license names and their official standard notices.
NOTICES = (
    LicenseTemplate("agpl", "GNU Affero General Public License", 1.0),
    LicenseTemplate(
        "apache-2.0", "Licensed under the Apache License, Version 2.0", 1.0
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate("cc-by", "Creative Commons Attribution", 1.0),
    LicenseTemplate("cc-by-nc", "CC BY-NC", 1.0),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial", 1.0),
    LicenseTemplate("cc-by-nd", "CC BY-ND", 1.0),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives", 1.0),
    LicenseTemplate("cc-by-sa", "CC BY-SA", 1.0),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike", 1.0),
    LicenseTemplate(
        "cc0", "has waived all copyright and related or neighboring rights to"
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", 1.0),
    LicenseTemplate("mit", "under the MIT License", 1.0),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = BASE_PHRASES + NOTICES
