"""Texts, standard headers and short notices of common licences, by identifier.

``TEMPLATES`` has a licence's short notice under its identifier, and longer
ones with an ending: ``-text`` is the whole licence, ``-header`` the standard
header of a source file, ``-grant`` and ``-opening`` their first sentences,
which often stand alone, and ``-brief`` a notice with a short version number.
``EXACT`` has the phrases that tell a licence from its relatives; of
alternatives, divided by ``|``, one must be there. Square brackets are around
what each licensor words anew, such as a holder's name.
"""

from __future__ import annotations

_MIT_OPENING = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction"
)
_MIT = f"""{_MIT_OPENING}, including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject
to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL [THE AUTHORS OR
COPYRIGHT HOLDERS] BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND [THE AUTHOR] DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL [THE AUTHOR] BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met"
)
_BSD = _BSD_OPENING + """:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY [THE COPYRIGHT HOLDERS AND CONTRIBUTORS] "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL [THE COPYRIGHT HOLDER OR CONTRIBUTORS] BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD = """
3. Neither the name of [the copyright holder nor the names of its contributors] may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_UNLICENSE = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as
a compiled binary, for any purpose, commercial or non-commercial, and by any means."""
_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will [the authors] be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you
use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""
_GNU_GRANT = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""
_GNU = _GNU_GRANT + """

This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.

You should have received a copy of the {name} along with this {work}. If not, see <https://www.gnu.org/licenses/>."""

TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "MIT-text": _MIT,
    "MIT-opening": _MIT_OPENING,
    "ISC": "Released under the ISC License.",
    "ISC-text": _ISC,
    "BSD-2-Clause-text": _BSD.format(""),
    "BSD-3-Clause-text": _BSD.format(_BSD_THIRD),
    "BSD-opening": _BSD_OPENING,
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-header": _APACHE,
    "MPL-2.0": "Licensed under the Mozilla Public License, version 2.0.",
    "MPL-2.0-header": _MPL,
    "Unlicense-opening": _UNLICENSE,
    "Zlib-text": _ZLIB,
    "BSL-1.0-header": "Distributed under the Boost Software License, Version 1.0.",
    "CC0-1.0": "Licensed under CC0 1.0.",
    "CC0-1.0-header": (
        "To the extent possible under law, [the author] has waived all copyright and related or neighboring rights to this work"
    ),
}
EXACT = {
    "MIT": ("mit license",),
    "ISC": ("isc license",),
    "BSD-3-Clause-text": ("endorse or promote products",),
    "Apache-2.0": ("apache license version 2 0|apache license 2 0|apache license v2 0",),
    "Apache-2.0-header": ("apache license version 2 0",),
    "MPL-2.0": ("mozilla public license version 2 0|mozilla public license 2 0|mozilla public license v 2 0",),
    "MPL-2.0-header": ("mozilla public license v 2 0",),
    "BSL-1.0-header": ("boost software license",),
    "CC0-1.0": ("cc0",),
}
for _id, _name, _version, _work in (
    ("GPL-2.0", "GNU General Public License", "2", "program"),
    ("GPL-3.0", "GNU General Public License", "3", "program"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "library"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "library"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "library"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "program"),
):
    TEMPLATES[_id] = f"licensed under the {_name}, version {_version}."
    EXACT[_id] = ("|".join(f"{_name} {said}{_version}" for said in ("version ", "v", "")),)
    TEMPLATES[f"{_id}-brief"], EXACT[f"{_id}-brief"] = f"licensed under the {_name} v{_version}.", EXACT[_id]
    for _ending, _text in (("-header", _GNU), ("-grant", _GNU_GRANT)):
        TEMPLATES[_id + _ending] = _text.format(name=_name, version=_version, work=_work)
        EXACT[_id + _ending] = (f"the {_name}", f"version {_version}")
for _id, _name in (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _version, _where in (("4.0", "International"), ("3.0", "Unported")):
        _key = f"CC-{_id}-{_version}"
        TEMPLATES[_key] = f"Licensed under CC {_id} {_version}."
        EXACT[_key] = (f"CC {_id} {_version}",)
        TEMPLATES[f"{_key}-header"] = f"This work is licensed under a Creative Commons {_name} {_version} {_where} License."
        EXACT[f"{_key}-header"] = (f"Creative Commons {_name} {_version}",)
