"""Known licence texts: full texts, with and without their titles, and the notices that stand for them.

The keys are SPDX identifiers. Long texts lie in ``full_licenses``, one file
per licence. A catalogue with more texts can be passed to ``known_digests``
in the same form as ``LICENSE_TEXTS``.
"""

from __future__ import annotations

import re
from importlib import resources

_SHORT_TEXTS: dict[str, tuple[str, ...]] = {
    "0BSD": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License").',
        "SPDX-License-Identifier: Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    ),
    "BSD-2-Clause": (
        "Released under the BSD 2-Clause License.",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "GPL-3.0-only": (
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-only",
    ),
    "ISC": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    "Zlib": (
        """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.

3. This notice may not be removed or altered from any source distribution.""",
    ),
}

#: Title lines that people put above texts which have none of their own.
_TITLES = {
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)"),
    "BSD-2-Clause": ("BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "The 2-Clause BSD License",
                     "The BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "The 3-Clause BSD License",
                     "The BSD 3-Clause License", "New BSD License", "Modified BSD License", "BSD License"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"),
    "MIT": ("MIT License", "The MIT License", "MIT License (MIT)", "The MIT License (MIT)",
            "This software is released under the MIT license:"),
    "Unlicense": ("The Unlicense", "Unlicense"),
    "Zlib": ("zlib License", "The zlib License", "zlib/libpng License", "The zlib/libpng License"),
}
#: Where the text below its own title starts, and where what may be left out at its end starts.
_PARTS = {
    "Apache-2.0": ("TERMS AND CONDITIONS FOR USE", ("END OF TERMS AND CONDITIONS", "APPENDIX: How to apply")),
    "BSL-1.0": ("Permission is hereby granted", ()),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International Public", ()),
    "CC0-1.0": ("Statement of Purpose", ()),
    "GPL-2.0-only": ("Everyone is permitted", ("END OF TERMS AND CONDITIONS", "How to Apply These Terms")),
    "GPL-3.0-only": ("Everyone is permitted", ("END OF TERMS AND CONDITIONS", "How to Apply These Terms")),
    "LGPL-2.1-only": ("Everyone is permitted", ("END OF TERMS AND CONDITIONS", "How to Apply These Terms")),
    "LGPL-3.0-only": ("Everyone is permitted", ()),
    "MPL-2.0": ("1. Definitions", ("Exhibit A - Source Code Form",)),
}
_FILES = ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0-only",
          "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "Unlicense")
_IDENTIFIED = ("0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "CC-BY-4.0", "GPL-2.0-or-later", "GPL-3.0-or-later",
               "ISC", "LGPL-2.1-or-later", "LGPL-3.0-or-later", "Zlib", *_FILES)


def _forms(name: str, text: str) -> list[str]:
    """A full text with and without titles, closing parts and the numbers of its clauses."""
    start, ends = _PARTS.get(name, ("", ()))
    forms = [part[at:] for part in (text, *(text[: text.rindex(end)] for end in ends)) for at in {0, text.index(start)}]
    if name in _TITLES:
        forms += [re.sub(r"(?m)^\s*\d\.\s", "* ", form) for form in forms]
        forms += [f"{title}\n\n{form}" for title in _TITLES[name] for form in forms]
    return forms


def _catalogue() -> dict[str, tuple[str, ...]]:
    texts = {name: list(known) for name, known in _SHORT_TEXTS.items()}
    for name in _IDENTIFIED:
        texts.setdefault(name, []).append(f"SPDX-License-Identifier: {name}")
    for name in ("0BSD", "ISC", "MIT", "Zlib"):
        texts[name] += _forms(name, _SHORT_TEXTS[name][-1])
    folder = resources.files("martlake.llm") / "full_licenses"
    for name in _FILES:
        texts[name] += _forms(name, (folder / f"{name}.txt").read_text("utf-8"))
    return {name: tuple(dict.fromkeys(known)) for name, known in texts.items()}


LICENSE_TEXTS = _catalogue()
