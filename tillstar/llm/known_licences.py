"""Reference texts of common licences and licence notices, keyed by SPDX identifier."""

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Spelling variants mapped to their canonical form, based on the SPDX matching guidelines.
# Replacements are applied in this order and also match inside words.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "artefact": "artifact",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "offence": "offense",
    "organis": "organiz",
    "per cent": "percent",
    "programme": "program",
    "recognis": "recogniz",
    "sub licens": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
}

_NO_WARRANTY_ISC = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

# The full text of short licences, and the standard header of long ones.
LICENCE_TEXTS = {
    "0BSD": f"""
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.
{_NO_WARRANTY_ISC}""",
    "Apache-2.0": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
""",
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "GPL-3.0-or-later": """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.
You should have received a copy of the GNU General Public License along with this program. If not, see
<https://www.gnu.org/licenses/>.
""",
    "ISC": f"""
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
{_NO_WARRANTY_ISC}""",
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
}

# Licence files are often truncated just before or after these phrases, which separate the terms from usage guidance.
END_PHRASES = ("END OF TERMS AND CONDITIONS", "For more information, please refer to")

# Aliases used for each licence in titles and notices, in addition to its SPDX identifier.
LICENCE_NAMES = {
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "AGPL-3.0-only": [
        "GNU Affero General Public License, version 3",
        "GNU AGPLv3",
        "AGPL-3.0",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "GPL-2.0-only": [
        "GNU General Public License, version 2",
        "GNU GPLv2",
        "GPLv2",
        "GPL-2.0",
    ],
    "GPL-3.0-only": [
        "GNU General Public License, version 3",
        "GNU GPLv3",
        "GPLv3",
        "GPL-3.0",
    ],
    "GPL-3.0-or-later": ["GNU General Public License, version 3 or later"],
    "ISC": ["ISC License"],
    "LGPL-3.0-only": [
        "GNU Lesser General Public License, version 3",
        "GNU LGPLv3",
        "LGPL-3.0",
    ],
    "MIT": ["MIT License", "MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": [],
}

# Creative Commons licence types and versions.
CREATIVE_COMMONS_TYPES = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
CREATIVE_COMMONS_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# A notice is built from one entry of each list, followed by a licence name.
NOTICE_PARTS = (
    ["", "This work is", "This software is", "This project is", "This file is"],
    ["licensed", "released", "distributed", "available"],
    ["under", "under a", "under the", "under the terms of the"],
)


def load_licence_files() -> dict[str, str]:
    """Load the full licence texts bundled with the package."""
    licence_dir = files(__package__) / "licence_texts"
    names = sorted(
        file.name for file in licence_dir.iterdir() if file.name.endswith(".txt")
    )
    return {
        name.removesuffix(".txt"): (licence_dir / name).read_text(encoding="utf-8")
        for name in names
    }


def iter_licence_texts() -> Iterator[tuple[str, str]]:
    """Yield (SPDX identifier, text) pairs for every known variant of a licence text or notice."""
    creative_commons_names = {
        f"CC-{cc_type}-{version}": [
            f"Creative Commons {name} {version}{suffix}"
            for suffix in ("", f" {scope} License")
        ]
        for (cc_type, name), (version, scope) in product(
            CREATIVE_COMMONS_TYPES.items(), CREATIVE_COMMONS_VERSIONS.items()
        )
    }
    for licence, text in LICENCE_TEXTS.items():
        titles = [
            "",
            *LICENCE_NAMES[licence],
            *(f"The {name}" for name in LICENCE_NAMES[licence]),
        ]
        yield from (
            (licence, "\n".join(parts))
            for parts in product(titles, ["", "All rights reserved"], [text])
        )
    for licence, text in load_licence_files().items():
        yield licence, text
        for terms, end_phrase, _ in (
            text.partition(phrase) for phrase in END_PHRASES if phrase in text
        ):
            yield from ((licence, terms), (licence, terms + end_phrase))
    for licence, names in (LICENCE_NAMES | creative_commons_names).items():
        yield licence, f"SPDX-License-Identifier: {licence}"
        yield from (
            (licence, " ".join(parts))
            for parts in product(*NOTICE_PARTS, [licence, *names])
        )
    yield ALL_RIGHTS_RESERVED, "All rights reserved"
