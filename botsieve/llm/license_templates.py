"""Templates for matching the text of common licenses and their standard notices.

``[ ... ]`` marks an optional section, ``{name:n}`` is a placeholder that matches 1 to ``n`` words, and
``( a | b )`` matches any of the listed alternatives. All other words are required. Matching ignores case and
punctuation.
"""

from __future__ import annotations

from typing import NamedTuple

# Confidence that the license applies to the text, by match type.
NAME, NOTICE, FULL_TEXT = 0.3, 0.8, 1.0


class LicenseTemplate(NamedTuple):
    """A text pattern that identifies the license ``label``, with the confidence ``score`` assigned to a match."""

    label: str
    score: float
    wording: str


# Plain license names whose match positions are reported individually.
BASE_PHRASES = (
    LicenseTemplate("mit", NAME, "MIT License"),
    LicenseTemplate("apache", NAME, "Apache License"),
    LicenseTemplate("gpl", NAME, "General Public License"),
)

_LICENSED_UNDER = "(licensed | licenced | released | distributed | published | available) under [the terms of] [the | a | an]"
_LICENSE = "(license | licence)"
_CC_END = f"(1.0 | 2.0 | 2.5 | 3.0 | 4.0 | {_LICENSE})"
_NON_COMMERCIAL = "(NC | NonCommercial | Non Commercial)"
_SHARE_ALIKE = "(SA | ShareAlike | Share Alike)"
_NO_DERIVATIVES = "(ND | NoDerivs | NoDerivatives | No Derivatives)"
_ATTRIBUTION = "(CC BY | Creative Commons Attribution)"

# Maps each label to the pattern that follows "licensed under" in a notice and to its SPDX identifier prefix.
_LICENSE_NAMES = {
    "mit": (f"(MIT | Expat) {_LICENSE}", "MIT"),
    "apache": (f"Apache [Software] ({_LICENSE} [[Version] 2.0] | 2.0)", "Apache"),
    "gpl": (
        f"[GNU] (General Public {_LICENSE} | GPL | GPLv2 | GPLv3) [version (2 | 3)]",
        "GPL",
    ),
    "lgpl": (f"[GNU] ((Lesser | Library) General Public {_LICENSE} | LGPL)", "LGPL"),
    "agpl": (f"[GNU] (Affero General Public {_LICENSE} | AGPL)", "AGPL"),
    "mpl": (f"(Mozilla Public {_LICENSE} | MPL)", "MPL"),
    "bsd": (f"[{{variant:2}}] BSD [{{variant:2}}] {_LICENSE}", "BSD"),
    "isc": (f"ISC {_LICENSE}", "ISC"),
    "unlicense": ("Unlicense", "Unlicense"),
}

_GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU %s General Public
    License [version {version:2}] as published by the Free Software Foundation [, either version {version:2} of
    the License, or at your option any later version]"""

TEMPLATES = (
    *(
        LicenseTemplate(label, NOTICE, f"{_LICENSED_UNDER} {name}")
        for label, (name, _) in _LICENSE_NAMES.items()
    ),
    *(
        LicenseTemplate(label, NOTICE, f"SPDX-License-Identifier: {prefix}")
        for label, (_, prefix) in _LICENSE_NAMES.items()
    ),
    LicenseTemplate(
        "cc0",
        NOTICE,
        f"(CC0 | Creative Commons Zero) (1.0 | Universal | Public Domain | {_LICENSE})",
    ),
    LicenseTemplate("cc-by", NOTICE, f"{_ATTRIBUTION} {_CC_END}"),
    LicenseTemplate("cc-by-sa", NOTICE, f"{_ATTRIBUTION} {_SHARE_ALIKE} [{_CC_END}]"),
    LicenseTemplate(
        "cc-by-nd", NOTICE, f"{_ATTRIBUTION} {_NO_DERIVATIVES} [{_CC_END}]"
    ),
    LicenseTemplate(
        "cc-by-nc",
        NOTICE,
        f"{_ATTRIBUTION} {_NON_COMMERCIAL} [{_SHARE_ALIKE} | {_NO_DERIVATIVES}] [{_CC_END}]",
    ),
    LicenseTemplate(
        "all-rights-reserved", NOTICE, "[Copyright {holder:10}] All rights reserved"
    ),
    LicenseTemplate("gpl", FULL_TEXT, _GNU_NOTICE % ""),
    LicenseTemplate("lgpl", FULL_TEXT, _GNU_NOTICE % "(Lesser | Library)"),
    LicenseTemplate("agpl", FULL_TEXT, _GNU_NOTICE % "Affero"),
    LicenseTemplate(
        "mit",
        FULL_TEXT,
        """Permission is hereby granted, free of charge, to any person obtaining a copy of {work:8} the "Software",
        to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
        merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
        the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice [including the next paragraph] shall be included in all copies or substantial
        portions of the Software. [THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND]""",
    ),
    LicenseTemplate(
        "apache",
        FULL_TEXT,
        """under the Apache License, Version 2.0 the "License"; you may not use {work:4} except in compliance with
        the License. [You may obtain a copy of the License at {address:12} Unless required by applicable law or
        agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS]""",
    ),
    LicenseTemplate(
        "bsd",
        FULL_TEXT,
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: [{number:1}] Redistributions of source code must retain the [above]
        copyright notice, this list of conditions and the following disclaimer. [{number:1}] Redistributions in
        binary form must reproduce the [above] copyright notice, this list of conditions and the following
        disclaimer in the documentation and/or other materials provided with the distribution. [[{number:1}] Neither
        the name of {holder:12} nor the names of its contributors may be used to endorse or promote products derived
        from this software without specific prior written permission.]""",
    ),
    LicenseTemplate(
        "isc",
        FULL_TEXT,
        """Permission to use, copy, modify, and [or] distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    LicenseTemplate(
        "mpl",
        FULL_TEXT,
        """This Source Code Form is subject to the terms of the Mozilla Public License, (v. | version) 2.0. [If a
        copy of the MPL was not distributed with this file, You can obtain one at]""",
    ),
    LicenseTemplate(
        "unlicense",
        FULL_TEXT,
        """This is free and unencumbered software released into the public domain. [Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software]""",
    ),
)
