"""Templates for common license texts and notices, by SPDX id."""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""

_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License.
"""

_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU = """
is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version.
"""

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# License names as they appear in one-line notices.
_NAMES = [
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("CC0-1.0", "CC0 1.0"),
    *(
        (spdx_id, f"the {name}, version {version}")
        for spdx_id, (name, version) in _GNU_LICENSES.items()
    ),
    *((f"CC-{terms}-4.0", f"CC {terms} 4.0") for terms in _CREATIVE_COMMONS),
    *(
        (f"CC-{terms}-4.0", f"a Creative Commons {name} 4.0 International License")
        for terms, name in _CREATIVE_COMMONS.items()
    ),
]

TEMPLATES: tuple[tuple[str, str], ...] = (
    ("MIT", _MIT),
    ("ISC", _ISC),
    ("Apache-2.0", _APACHE),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + _NO_ENDORSEMENT),
    ("MPL-2.0", _MPL),
    ("Unlicense", _UNLICENSE),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        (spdx_id, _GNU.format(name=name, version=v))
        for spdx_id, (name, v) in _GNU_LICENSES.items()
    ),
    *(
        (spdx_id, f"{verb} under {name}.")
        for spdx_id, name in _NAMES
        for verb in ("Licensed", "Released")
    ),
    *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in dict(_NAMES)),
)
