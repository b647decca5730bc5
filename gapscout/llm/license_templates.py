"""Text templates for detecting common licences."""

from __future__ import annotations

from dataclasses import dataclass

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
NON_COMMERCIAL = "non_commercial"
RESERVED = "reserved"
# Ordered from least to most restrictive.
CATEGORIES = (PERMISSIVE, COPYLEFT, NON_COMMERCIAL, RESERVED)


@dataclass(frozen=True)
class LicenseTemplate:
    """A notice or passage that identifies ``license``. Matching ignores case and punctuation in ``text``.

    Notices for different licences may differ by a single word, so a match must include every word in
    ``essential``, regardless of its overall coverage.
    """

    license: str
    category: str
    text: str
    essential: str = ""


# (SPDX identifier, category, {name used in notices: essential words})
_LICENSE_NAMES = (
    ("MIT", PERMISSIVE, {"the MIT License": "mit"}),
    ("ISC", PERMISSIVE, {"the ISC License": "isc"}),
    ("Apache-2.0", PERMISSIVE, {"the Apache License, Version 2.0": "apache 2"}),
    ("BSD-2-Clause", PERMISSIVE, {"the BSD 2-Clause License": "bsd 2"}),
    ("BSD-3-Clause", PERMISSIVE, {"the BSD 3-Clause License": "bsd 3"}),
    ("MPL-2.0", COPYLEFT, {"the Mozilla Public License, Version 2.0": "mozilla 2"}),
    (
        "GPL-2.0",
        COPYLEFT,
        {
            "the GNU General Public License, version 2": "general 2",
            "the GNU GPL v2": "gpl v2",
        },
    ),
    (
        "GPL-3.0",
        COPYLEFT,
        {
            "the GNU General Public License, version 3": "general 3",
            "the GNU GPL v3": "gpl v3",
        },
    ),
    (
        "LGPL-2.1",
        COPYLEFT,
        {"the GNU Lesser General Public License, version 2.1": "lesser 2 1"},
    ),
    (
        "LGPL-3.0",
        COPYLEFT,
        {"the GNU Lesser General Public License, version 3": "lesser 3"},
    ),
    (
        "AGPL-3.0",
        COPYLEFT,
        {"the GNU Affero General Public License, version 3": "affero"},
    ),
    ("CC0-1.0", PERMISSIVE, {"CC0 1.0 Universal": "cc0"}),
    (
        "CC-BY-4.0",
        PERMISSIVE,
        {"CC BY 4.0": "cc by 4", "a Creative Commons Attribution 4.0": "attribution 4"},
    ),
    (
        "CC-BY-SA-4.0",
        COPYLEFT,
        {
            "CC BY-SA 4.0": "cc sa 4",
            "a Creative Commons Attribution-ShareAlike 4.0": "sharealike 4",
        },
    ),
    (
        "CC-BY-ND-4.0",
        RESERVED,
        {
            "CC BY-ND 4.0": "cc nd 4",
            "a Creative Commons Attribution-NoDerivatives 4.0": "noderivatives 4",
        },
    ),
    (
        "CC-BY-NC-4.0",
        NON_COMMERCIAL,
        {
            "CC BY-NC 4.0": "cc nc 4",
            "a Creative Commons Attribution-NonCommercial 4.0": "noncommercial 4",
        },
    ),
    ("CC-BY-NC-SA-4.0", NON_COMMERCIAL, {"CC BY-NC-SA 4.0": "cc nc sa 4"}),
    ("CC-BY-NC-ND-4.0", RESERVED, {"CC BY-NC-ND 4.0": "cc nc nd 4"}),
)
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

# Grant clauses and standard headers, quoted from the published licences.
_GPL_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "Public License as published by the Free Software Foundation, either version {} of the License, or (at "
    "your option) any later version."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met: Redistributions of source code must retain the above copyright "
    "notice, this list of conditions and the following disclaimer. Redistributions in binary form must "
    "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
_PASSAGE_TEMPLATES = (
    LicenseTemplate(
        "MIT",
        PERMISSIVE,
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software.",
    ),
    LicenseTemplate(
        "ISC",
        PERMISSIVE,
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "Apache-2.0",
        PERMISSIVE,
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "apache",
    ),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, _BSD_CONDITIONS),
    LicenseTemplate(
        "BSD-3-Clause",
        PERMISSIVE,
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission.",
        "endorse",
    ),
    LicenseTemplate(
        "Unlicense",
        PERMISSIVE,
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate(
        "MPL-2.0",
        COPYLEFT,
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "mozilla",
    ),
    LicenseTemplate("GPL-2.0", COPYLEFT, _GPL_HEADER.format("General", "2"), "2"),
    LicenseTemplate("GPL-3.0", COPYLEFT, _GPL_HEADER.format("General", "3"), "3"),
    LicenseTemplate(
        "LGPL-2.1", COPYLEFT, _GPL_HEADER.format("Lesser General", "2.1"), "lesser 2 1"
    ),
    LicenseTemplate(
        "LGPL-3.0", COPYLEFT, _GPL_HEADER.format("Lesser General", "3"), "lesser 3"
    ),
    LicenseTemplate(
        "AGPL-3.0", COPYLEFT, _GPL_HEADER.format("Affero General", "3"), "affero"
    ),
    LicenseTemplate(
        "All-Rights-Reserved", RESERVED, "All rights reserved.", "all rights reserved"
    ),
)

COMMON_TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, category, f"{prefix} {name}", essential)
        for spdx_id, category, names in _LICENSE_NAMES
        for name, essential in names.items()
        for prefix in _NOTICE_PREFIXES
    ),
    *_PASSAGE_TEMPLATES,
)
