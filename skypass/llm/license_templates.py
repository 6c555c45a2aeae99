"""Default licence templates: one-line notices, standard file headers and the texts of short public licences."""

from pathlib import Path
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence's SPDX identifier, its template text, and the keywords that a match must contain."""

    license: str
    text: str
    keywords: str = ""


def read_templates(directory: str | Path) -> tuple[LicenseTemplate, ...]:
    """Load extra templates, such as full texts of long licences, from local ``<identifier>.txt`` files."""
    return tuple(
        LicenseTemplate(file.stem, file.read_text("utf-8"))
        for file in sorted(Path(directory).glob("*.txt"))
    )


# Words that distinguish licences within a family.
LICENSE_QUALIFIERS = (
    "affero",
    "lesser",
    "nc",
    "nd",
    "sa",
    "noncommercial",
    "noderivatives",
    "noderivs",
    "sharealike",
)

# Common prefixes of one-line notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
    "This software is released under",
)

# Maps each Creative Commons licence's short name to its long name.
_CREATIVE_COMMONS_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# (SPDX identifier, licence name as written in notices).
_LICENSE_NAMES = (
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("BSL-1.0", "the Boost Software License, Version 1.0"),
    ("EPL-2.0", "the Eclipse Public License 2.0"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("GPL-2.0", "the GNU General Public License, version 2"),
    ("GPL-3.0", "the GNU General Public License, version 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3"),
    ("CC0-1.0", "CC0 1.0"),
    *(
        (f"CC-{short}-{version}", f"CC {short} {version}")
        for short in _CREATIVE_COMMONS_VARIANTS
        for version in ("3.0", "4.0")
    ),
    *(
        (f"CC-{short}-4.0", f"a Creative Commons {long} 4.0 International License")
        for short, long in _CREATIVE_COMMONS_VARIANTS.items()
    ),
)

_MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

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
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

# GNU licences as (SPDX identifier, type of work named in the header, licence name, version).
_GNU_VARIANTS = (
    ("GPL-2.0", "program", "General", "2"),
    ("GPL-3.0", "program", "General", "3"),
    ("LGPL-2.0", "library", "Library General", "2"),
    ("LGPL-2.0", "library", "Lesser General", "2"),
    ("LGPL-2.1", "library", "Lesser General", "2.1"),
    ("LGPL-3.0", "program", "Lesser General", "3"),
    ("AGPL-3.0", "program", "Affero General", "3"),
)

_GNU_HEADER = """This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}
Public License as published by the Free Software Foundation, either version {2} of the License, or (at your option) any
later version.

This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} Public License for more details.

You should have received a copy of the GNU {1} Public License along with this {0}{3}."""

_GNU_HEADER_SUFFIXES = (
    "",
    "; if not, write to the Free Software Foundation",
    "; if not, see <https://www.gnu.org/licenses/>",
)

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_ZLIB_TEXT = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.

3. This notice may not be removed or altered from any source distribution."""

_UNLICENSE_TEXT = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright
interest in the software to the public domain. We make this dedication for the benefit of the public at large and to the
detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity of
all present and future rights to this software under copyright law."""

LICENSE_TEMPLATES = (
    LicenseTemplate("MIT", _MIT_TEXT),
    LicenseTemplate("ISC", _ISC_TEXT),
    LicenseTemplate("BSD-2-Clause", _BSD_TEXT.format(third_clause="")),
    LicenseTemplate(
        "BSD-3-Clause", _BSD_TEXT.format(third_clause=_BSD_THIRD_CLAUSE), "endorse"
    ),
    LicenseTemplate("Apache-2.0", _APACHE_HEADER, "Apache 2.0"),
    LicenseTemplate("MPL-2.0", _MPL_HEADER, "Mozilla 2.0"),
    LicenseTemplate("Zlib", _ZLIB_TEXT),
    LicenseTemplate("Unlicense", _UNLICENSE_TEXT),
    *(
        LicenseTemplate(
            license,
            _GNU_HEADER.format(work_type, name, version, suffix),
            f"{name} {version}",
        )
        for suffix in _GNU_HEADER_SUFFIXES
        for license, work_type, name, version in _GNU_VARIANTS
    ),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        LicenseTemplate(
            license,
            f"{prefix} {name}.",
            name.removeprefix("the ").removeprefix("a ").replace("License", ""),
        )
        for license, name in _LICENSE_NAMES
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        LicenseTemplate(license, f"SPDX-License-Identifier: {license}", license)
        for license in dict(_LICENSE_NAMES)
    ),
)
