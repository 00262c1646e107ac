"""Wording by which common licences and rights notices are declared: identifier, then typical text."""

TEMPLATES = {
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0.
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        See the License for the specific language governing permissions and limitations under the License.
        Released under the Apache License 2.0. SPDX-License-Identifier: Apache-2.0""",
    "MIT": """
        Released under the MIT License. Licensed under the MIT License. This project is licensed under the terms of
        the MIT license. Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software. The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software. SPDX-License-Identifier: MIT""",
    "BSD-3-Clause": """
        Licensed under the BSD 3-Clause License. Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met: Redistributions of source code must
        retain the above copyright notice, this list of conditions and the following disclaimer. Neither the name of the
        copyright holder nor the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission. SPDX-License-Identifier: BSD-3-Clause""",
    "GPL-3.0": """
        This work is licensed under the GNU General Public License, version 3. This program is free software: you can
        redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free
        Software Foundation, either version 3 of the License, or (at your option) any later version. Released under the
        GNU General Public License v3.0. SPDX-License-Identifier: GPL-3.0-or-later""",
    "GPL-2.0": """
        This work is licensed under the GNU General Public License, version 2. This program is free software; you can
        redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free
        Software Foundation; either version 2 of the License, or (at your option) any later version.
        SPDX-License-Identifier: GPL-2.0-or-later""",
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/. Licensed under the Mozilla
        Public License 2.0. SPDX-License-Identifier: MPL-2.0""",
    "CC0-1.0": """
        Dedicated to the public domain under CC0 1.0. To the extent possible under law, the author has waived all
        copyright and related or neighboring rights to this work.""",
    "all-rights-reserved": """
        All rights reserved. Copyright holder, all rights reserved. No part of this publication may be reproduced
        without the prior written permission of the publisher.""",
}

#: Names that notices use, the short ones included; those with no wording above are declared by name alone.
NAMES = {
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0"],
    "MIT": ["MIT License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause"],
    "ISC": ["ISC License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2", "GPL v2", "GPL-2.0", "GNU GPL version 2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3", "GPL v3", "GPL-3.0", "GNU GPL version 3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPLv2.1", "LGPL v2.1", "LGPL-2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3", "LGPL v3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3", "AGPL v3", "AGPL-3.0"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0", "MPL-2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "EPL 2.0", "EPL-2.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
}
_TERMS = {"BY": "", "BY-SA": "-ShareAlike", "BY-NC": "-NonCommercial", "BY-ND": "-NoDerivatives"}
_TERMS |= {"BY-NC-SA": "-NonCommercial-ShareAlike", "BY-NC-ND": "-NonCommercial-NoDerivatives"}
for _version, _scope in (("4.0", "International"), ("3.0", "Unported")):
    for _code, _terms in _TERMS.items():
        _long = f"Creative Commons Attribution{_terms} {_version}"
        NAMES[f"CC-{_code}-{_version}"] = [f"a {_long} {_scope} License", f"{_long} {_scope}", f"CC {_code} {_version}", f"CC-{_code}-{_version}"]

for _license, _names in NAMES.items():
    _said = [f"This work is licensed under the {n}. Released under {n}. Available under {n}. Distributed under the terms of the {n}." for n in _names]
    _said += [f"This work is licensed under {n}. Licensed under {n}. Published under the {n}." for n in _names]
    TEMPLATES[_license] = " ".join([TEMPLATES.get(_license, ""), *_said, f"SPDX-License-Identifier: {_license}"])
