"""Templates for common license notices and texts, labeled by SPDX identifier.

Notices and short licenses are defined inline. Long licenses are loaded from a directory.
"""

from itertools import product
from pathlib import Path
from typing import NamedTuple


class Template(NamedTuple):
    """A license text variant and the required words that distinguish it from similar licenses."""

    license: str
    text: str
    required_words: str = ""


# Location of common license texts on Debian-based systems.
SYSTEM_FOLDER = "/usr/share/common-licenses"

# Words that indicate a different license when inserted into a notice.
QUALIFIERS = (
    "no non not commercial noncommercial derivatives derivs noderivatives noderivs share alike"
    " sharealike nc nd sa lesser library affero"
)

# Maps file names in SYSTEM_FOLDER to SPDX identifiers where the two differ.
_IDENTIFIERS = {
    "Artistic": "Artistic-1.0-Perl",
    "BSD": "BSD-3-Clause",
    **{name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")},
}

# Text after this marker only explains how to apply the license and is often omitted.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
"""

_MIT_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
"""

_BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_NOTICE = """
is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public
License as published by the Free Software Foundation, either version {version} of the License
"""

# Identifier, name and version of each GNU license.
_GNU = [
    ("GPL-1.0", "General", "1"),
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.0", "Lesser General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]

_GNU_NOTICE_VARIANTS = (
    _GNU_NOTICE,
    "under the GNU {name} Public License, version {version}",
    "GNU {name} Public License, Version {version}",
    "GNU {name} Public License v{version}",
)

# Creative Commons licenses and the spelling variants of each term.
_CREATIVE_COMMONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_TERMS = {
    "BY": ["Creative Commons Attribution"],
    "SA": ["ShareAlike", "Share Alike"],
    "ND": ["NoDerivatives", "NoDerivs", "No Derivatives"],
    "NC": ["NonCommercial", "Non-Commercial"],
}

_NOTICE_TEMPLATES = (
    Template("MIT", _MIT),
    Template("MIT", _MIT + _MIT_DISCLAIMER),
    Template("MIT", "under the MIT License", "MIT"),
    Template("ISC", _ISC, "notice"),
    Template("ISC", "under the ISC License", "ISC"),
    Template("BSD-2-Clause", _BSD_TWO_CLAUSES),
    Template("BSD-2-Clause", "under the BSD 2-Clause License", "BSD 2"),
    Template("BSD-3-Clause", _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE, "endorse"),
    Template("BSD-3-Clause", "under the BSD 3-Clause License", "BSD 3"),
    Template("Apache-2.0", _APACHE, "Apache 2"),
    Template("Apache-2.0", "under the Apache License, Version 2.0", "Apache 2"),
    Template("Apache-2.0", "Apache License, Version 2.0, January 2004", "Apache 2"),
    Template("MPL-2.0", _MOZILLA, "Mozilla 2"),
    Template("MPL-2.0", "under the Mozilla Public License 2.0", "Mozilla 2"),
    Template("MPL-2.0", "Mozilla Public License Version 2.0", "Mozilla 2"),
    Template(
        "GFDL-1.2", "GNU Free Documentation License, Version 1.2", "Documentation 2"
    ),
    Template(
        "GFDL-1.3", "GNU Free Documentation License, Version 1.3", "Documentation 3"
    ),
    Template("Unlicense", _UNLICENSE, "unencumbered"),
    Template("CC0-1.0", "CC0 1.0"),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    *(
        Template(
            identifier,
            variant.format(name=name, version=version),
            (
                f"GNU {name} v{version}"
                if "v{version}" in variant
                else f"GNU {name} {version}"
            ),
        )
        for identifier, name, version in _GNU
        for variant in _GNU_NOTICE_VARIANTS
    ),
    *(
        Template(f"CC-{code}-{version}", f"{name} {version}", f"{name} {version}")
        for code in _CREATIVE_COMMONS
        for name in (
            f"CC {code}",
            *map("-".join, product(*map(_TERMS.get, code.split("-")))),
        )
        for version in ("3.0", "4.0")
    ),
)

COMMON_LICENSES = (
    *_NOTICE_TEMPLATES,
    *(
        Template(
            identifier, f"SPDX-License-Identifier: {identifier}", f"SPDX {identifier}"
        )
        for identifier in dict.fromkeys(
            template.license for template in _NOTICE_TEMPLATES
        )
    ),
)


def load_full_text_templates(directory: str = SYSTEM_FOLDER) -> tuple[Template, ...]:
    """Load license terms from local files named by identifier, or none if the path is missing."""
    files = [
        file
        for file in Path(directory).glob("*")
        if file.is_file() and not file.is_symlink()
    ]
    texts = {
        file.name.removesuffix(".txt"): file.read_text("utf-8")
        for file in sorted(files)
    }
    return tuple(
        Template(_IDENTIFIERS.get(name, name), text.partition(_END_OF_TERMS)[0])
        for name, text in texts.items()
    )
