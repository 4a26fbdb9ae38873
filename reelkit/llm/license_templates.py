"""Text templates for common licenses and their notices, keyed by SPDX identifier.

Matching ignores case and punctuation. Phrases in double braces must match exactly, since they are all that
distinguishes similar licenses. Full texts of long licenses are not included; load them with ``read_templates``.
"""

from pathlib import Path

_BSD_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met:
    Redistributions of source code must retain the above copyright notice, this list of conditions and the following
    disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to {{endorse or promote}}
    products derived from this software without specific prior written permission.
"""
_MIT = """
    Permission is hereby granted, {{free of charge}}, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice shall be included in all copies or substantial portions of
    the Software.
"""
_MIT_DISCLAIMER = """
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
    WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
    OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
    OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_APACHE_HEADER = """
    Licensed under the {{Apache License, Version 2.0}} (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
    an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License.
"""
_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose {{with or without fee}} is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_MPL_HEADER = """
    This Source Code Form is subject to the terms of the {{Mozilla Public License, v. 2.0}}. If a copy of the MPL was
    not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_OLD_MPL_HEADER = """
    The contents of this file are subject to the {{Mozilla Public License Version 1.1}} (the "License"); you may not use
    this file except in compliance with the License.
"""
_EPL_HEADER = "This program and the accompanying materials are made available under the terms of the {{%s}}"
_GFDL_HEADER = """
    Permission is granted to copy, distribute and/or modify this document under the terms of the
    {{GNU Free Documentation License, Version %s}} or any later version published by the Free Software Foundation
"""
_ZLIB = """
    This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
    liable for any damages arising from the use of this software.
    Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
    {{alter it and redistribute it freely}}, subject to the following restrictions:
"""


def _gnu_templates(short_name: str, name: str, version: str) -> tuple[str, ...]:
    return (
        "licensed under the {{%s, version %s}}" % (name, version),
        "licensed under the {{%s v%s}}" % (name, version),
        "licensed under the {{%sv%s}}" % (short_name, version),
        "This program is free software: you can redistribute it and/or modify it under the terms of the {{%s}} as "
        "published by the Free Software Foundation, either {{version %s}} of the License, or (at your option) any "
        "later version." % (name, version),
    )


def _creative_commons_templates(
    short_name: str, name: str
) -> dict[str, tuple[str, ...]]:
    return {
        f"CC-{short_name}-{version}": (
            "licensed under {{CC %s %s}}" % (short_name, version),
            "licensed under a {{Creative Commons %s %s}} License" % (name, version),
        )
        for version in ("3.0", "4.0")
    }


_TEMPLATES_BY_LICENSE = {
    "MIT": ("released under the {{MIT License}}", _MIT, _MIT + _MIT_DISCLAIMER),
    "Apache-2.0": (
        "licensed under the {{Apache License, Version 2.0}}",
        "licensed under the {{Apache 2.0}} license",
        _APACHE_HEADER,
    ),
    "BSD-2-Clause": ("licensed under the {{BSD 2-Clause}} License", _BSD_CLAUSES),
    "BSD-3-Clause": (
        "licensed under the {{BSD 3-Clause}} License",
        _BSD_CLAUSES + _BSD_NO_ENDORSEMENT,
    ),
    "ISC": ("released under the {{ISC License}}", _ISC),
    "MPL-2.0": (
        "licensed under the {{Mozilla Public License, version 2.0}}",
        _MPL_HEADER,
    ),
    "MPL-1.1": (_OLD_MPL_HEADER,),
    "EPL-1.0": (_EPL_HEADER % "Eclipse Public License v1.0",),
    "EPL-2.0": (
        _EPL_HEADER % "Eclipse Public License 2.0",
        _EPL_HEADER % "Eclipse Public License v. 2.0",
    ),
    "BSL-1.0": ("Distributed under the {{Boost Software License, Version 1.0}}",),
    "Zlib": (_ZLIB,),
    "GFDL-1.2": (_GFDL_HEADER % "1.2",),
    "GFDL-1.3": (_GFDL_HEADER % "1.3",),
    "GPL-2.0": _gnu_templates("GPL", "GNU General Public License", "2"),
    "GPL-3.0": _gnu_templates("GPL", "GNU General Public License", "3"),
    "LGPL-2.1": _gnu_templates("LGPL", "GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_templates("LGPL", "GNU Lesser General Public License", "3"),
    "AGPL-3.0": _gnu_templates("AGPL", "GNU Affero General Public License", "3"),
    **_creative_commons_templates("BY", "Attribution"),
    **_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    **_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    **_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    **_creative_commons_templates("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    **_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC0-1.0": (
        "{{CC0 1.0}} Universal",
        "dedicated to the public domain under {{CC0}}",
    ),
    "Unlicense": (
        "This is {{free and unencumbered software}} released into the public domain.",
    ),
}

# (license id, template) pairs. A license can have several templates.
COMMON_TEMPLATES = (
    *(
        (license_id, template)
        for license_id, templates in _TEMPLATES_BY_LICENSE.items()
        for template in templates
    ),
    *(
        (license_id, "SPDX-License-{{Identifier: %s}}" % license_id)
        for license_id in _TEMPLATES_BY_LICENSE
    ),
    ("LicenseRef-all-rights-reserved", "{{All rights reserved}}"),
)


def read_templates(folder: str) -> list[tuple[str, str]]:
    """Read one template per ``.txt`` file in a local folder (e.g. the SPDX list). The file stem is the license id."""
    return [
        (path.stem, path.read_text("utf-8", "replace"))
        for path in sorted(Path(folder).glob("*.txt"))
    ]
