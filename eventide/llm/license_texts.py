"""Texts by which licences are known, by SPDX identifier: short licences whole, long ones by their
titles, the notices that they ask authors to use, and customary one-line forms."""

from __future__ import annotations

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES
OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT
NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages
arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this software
in a product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""

UNLICENSE = """This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means."""

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""

MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed
with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

#: GNU licences: identifier, name, version, and the date in the title.
GNU = [
    ("GPL-1.0", "GNU General Public License", "1", "February 1989"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("GFDL-1.2", "GNU Free Documentation License", "1.2", "November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License", "1.3", "3 November 2008"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
]

#: Terms of the Creative Commons licences, and what each version calls its scope.
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
SCOPES = {"3.0": "Unported", "4.0": "International"}


def _gnu(name: str, version: str, date: str) -> list[str]:
    short = "".join(word[0] for word in name.split()[1:])
    return [f"Licensed under the {name}, version {version}", f"Licensed under the {short}, version {version}", f"{name} Version {version}, {date}",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the "
            f"Free Software Foundation, either version {version} of the License, or (at your option) any later version."]


def notices() -> dict[str, list[str]]:
    """Texts of each licence by its SPDX identifier."""
    known = {
        "0BSD": [f"{ISC_GRANT}.\n{ISC_DISCLAIMER}", "Licensed under the BSD Zero Clause License"],
        "Apache-2.0": ["Licensed under the Apache License, Version 2.0", APACHE_NOTICE, "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
        "BSD-2-Clause": [f"{BSD_CONDITIONS}\n{BSD_DISCLAIMER}", "Released under the BSD 2-Clause License"],
        "BSD-3-Clause": [f"{BSD_CONDITIONS}\n{BSD_NO_ENDORSEMENT}\n{BSD_DISCLAIMER}", "Released under the BSD 3-Clause License",
                         "Use of this source code is governed by a BSD-style license"],
        "CC0-1.0": ["Creative Commons Legal Code CC0 1.0 Universal", "Licensed under CC0 1.0"],
        "GPL-1.0-or-later": ["Licensed under the GNU General Public License"],
        "ISC": [f"{ISC_GRANT}{ISC_CONDITION}.\n{ISC_DISCLAIMER}", "Released under the ISC License"],
        "MIT": [MIT, "Released under the MIT License", "Licensed under the MIT License"],
        "MPL-1.1": ["Mozilla Public License Version 1.1"],
        "MPL-2.0": [MPL_NOTICE, "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
        "Python-2.0": ["Python Software Foundation License Version 2"],
        "Unlicense": [UNLICENSE],
        "Zlib": [ZLIB, "Released under the zlib License"],
    }
    known |= {identifier: _gnu(*rest) for identifier, *rest in GNU}
    for terms, name in CREATIVE_COMMONS.items():
        for version, scope in SCOPES.items():
            known[f"CC-{terms}-{version}"] = [f"Licensed under CC {terms} {version}", f"Licensed under a Creative Commons {name} {version} {scope} License",
                                              f"Creative Commons {name} {version} {scope} Public License"]
    return known
