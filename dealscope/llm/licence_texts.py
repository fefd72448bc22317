"""Licence notices and licence texts that documents are compared with.

Names are SPDX identifiers.  Copyright lines are left out, as they differ between works.
Braces mark the words that name the licence or its version: a notice must have them.
"""

import re
from importlib import resources

_OPENINGS = ("Licensed {under", "Licensed under {the", "Released under {the", "Distributed under the terms of {the")


def _named(identifier: str, *names: str) -> list[str]:
    """Short notices with any of a licence's names, and its SPDX line."""
    return [f"{opening} {name}}}." for name in names for opening in _OPENINGS] + [f"SPDX-License-{{Identifier: {identifier}}}"]


def _full(name: str) -> str:
    return resources.files("dealscope.llm").joinpath("full_licences", f"{name}.txt").read_text("utf-8")


def _gnu(kind: str, version: str, noun: str = "program") -> list[str]:
    """The notice for source files, for a version or any later one and for that one alone."""
    end = f"""This {noun} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
        without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See
        the GNU {kind} for more details."""
    start = f"This {noun} is free software: you can redistribute it and/or modify it under the terms of"
    return [
        f"""{start} the {{GNU {kind}}} as published by the Free Software Foundation, either
        {{version {version} of the License}}, or (at your option) any later version. {end}""",
        f"{start} the {{GNU {kind}}} {{version {version}}} as published by the Free Software Foundation. {end}",
    ]


def _creative_commons(code: str, kind: str, version: str) -> list[str]:
    titles = [f"Creative Commons {kind} {version}", f"Creative Commons {kind} {version} International License"]
    works = [f"This work is licensed under a {{Creative Commons {kind} {version}}} International License."]
    return works + _named(f"CC-{code}-{version}", f"CC {code} {version}", *titles)


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software
    without restriction, including without limitation the rights to use, copy, modify, merge,
    publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
    to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
    INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
    PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
    FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
    OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
    DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies.
    THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
    SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
    THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
    DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
    CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE
    OR PERFORMANCE OF THIS SOFTWARE."""
_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided with
    the distribution."""
_BSD_THIRD = """3. Neither the {name of the} copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
    FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
    CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
    DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
    DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
    IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
    OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

LICENCE_TEXTS = {
    "MIT": [
        "Released under the {MIT License}.",
        "Licensed under the {MIT License}.",
        _MIT,
        *_named("MIT", "MIT License"),
    ],
    "ISC": [
        _ISC,
        *_named("ISC", "ISC License"),
    ],
    "MIT-0": [_MIT.partition(", subject to")[0] + ". " + _MIT[_MIT.index("THE SOFTWARE IS") :], *_named("MIT-0", "MIT No Attribution License")],
    "0BSD": [_ISC.partition(", provided")[0] + ". " + _ISC[_ISC.index("THE SOFTWARE IS") :], *_named("0BSD", "Zero-Clause BSD License")],
    "BSD-2-Clause": [
        f"{_BSD_START} {_BSD_END}",
        *_named("BSD-2-Clause", "BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    ],
    "BSD-3-Clause": [
        f"{_BSD_START} {_BSD_THIRD} {_BSD_END}",
        *_named("BSD-3-Clause", "BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    ],
    "Apache-2.0": [
        """Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the
        License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions
        and limitations under the License.""",
        *_named("Apache-2.0", "Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
        _full("Apache-2.0"),
    ],
    "GPL-2.0": [
        "This work is licensed under the {GNU General Public License, version 2}.",
        *_gnu("General Public License", "2"),
        *_named("GPL-2.0", "GNU General Public License, version 2", "GNU General Public License v2", "GPLv2", "GNU GPL version 2"),
        _full("GPL-2.0"),
    ],
    "GPL-3.0": [
        "This work is licensed under the {GNU General Public License, version 3}.",
        *_gnu("General Public License", "3"),
        *_named("GPL-3.0", "GNU General Public License, version 3", "GNU General Public License v3", "GPLv3", "GNU GPL version 3"),
        _full("GPL-3.0"),
    ],
    "LGPL-2.0": [
        "This work is licensed under the {GNU Library General Public License, version 2}.",
        *_gnu("Library General Public License", "2", "library"),
        *_named("LGPL-2.0", "GNU Library General Public License, version 2", "GNU Library General Public License v2", "LGPLv2", "GNU LGPL version 2"),
        _full("LGPL-2.0"),
    ],
    "LGPL-2.1": [
        "This work is licensed under the {GNU Lesser General Public License, version 2.1}.",
        *_gnu("Lesser General Public License", "2.1", "library"),
        *_named("LGPL-2.1", "GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPLv2.1", "GNU LGPL version 2.1"),
        _full("LGPL-2.1"),
    ],
    "LGPL-3.0": [
        "This work is licensed under the {GNU Lesser General Public License, version 3}.",
        *_gnu("Lesser General Public License", "3", "library"),
        *_named("LGPL-3.0", "GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3", "LGPLv3", "GNU LGPL version 3"),
        _full("LGPL-3.0"),
    ],
    "AGPL-3.0": [
        "This work is licensed under the {GNU Affero General Public License, version 3}.",
        *_gnu("Affero General Public License", "3"),
        *_named("AGPL-3.0", "GNU Affero General Public License, version 3", "GNU Affero General Public License v3", "AGPLv3", "GNU AGPL version 3"),
        # The text is that of the GPL 3 under another name, but for one section.
        re.sub("GNU General", "GNU Affero General", _full("GPL-3.0"), flags=re.IGNORECASE),
    ],
    "MPL-1.1": [*_named("MPL-1.1", "Mozilla Public License, Version 1.1", "MPL 1.1"), _full("MPL-1.1")],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy
        of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
        *_named("MPL-2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
        _full("MPL-2.0"),
    ],
    "GFDL-1.2": [*_named("GFDL-1.2", "GNU Free Documentation License, Version 1.2"), _full("GFDL-1.2")],
    "GFDL-1.3": [*_named("GFDL-1.3", "GNU Free Documentation License, Version 1.3"), _full("GFDL-1.3")],
    "Unlicense": [
        """This is free and unencumbered software released into the public domain.
        Anyone is free to copy, modify, publish, use, compile, sell, or
        distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any
        means.
        In jurisdictions that recognize copyright laws, the author or authors
        of this software dedicate any and all copyright interest in the
        software to the public domain. We make this dedication for the benefit
        of the public at large and to the detriment of our heirs and
        successors. We intend this dedication to be an overt act of
        relinquishment in perpetuity of all present and future rights to this
        software under copyright law.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
        EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
        IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR
        OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
        ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
        OTHER DEALINGS IN THE SOFTWARE.""",
        "This is free and unencumbered software {released into the public domain}.",
        "Released under the {Unlicense license}.",
        "Released {under the Unlicense}.",
        "SPDX-License-{Identifier: Unlicense}",
    ],
    "CC0-1.0": [
        "To the extent possible under law, the author has {waived all copyright} and related or neighboring rights to this work.",
        *_named("CC0-1.0", "CC0 1.0", "Creative Commons Zero 1.0", "CC0 1.0 Universal"),
        _full("CC0-1.0"),
    ],
    "CC-BY-4.0": _creative_commons("BY", "Attribution", "4.0"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike", "4.0"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial", "4.0"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives", "4.0"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "4.0"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "4.0"),
}
