"""Text templates for detecting common licences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express or implied '
    "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular "
    "purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct, "
    "indirect, incidental, special, exemplary, or consequential damages."
)

# Common one-line notices and the prescribed grant or standard header of each licence, keyed by SPDX identifier.
_LICENSE_TEXTS = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ],
    "CC0-1.0": ["CC0 1.0 Universal", "Dedicated to the public domain under CC0 1.0."],
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. The "
        'software is provided "as is" and the author disclaims all warranties with regard to this software including '
        "all implied warranties of merchantability and fitness.",
    ],
    "LicenseRef-Proprietary": [
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
    ],
    "MIT": [
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        'substantial portions of the Software. The Software is provided "as is", without warranty of any kind, express '
        "or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose "
        "and noninfringement.",
    ],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source "
        "code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ],
}

# Name, version and date of each GNU licence. Their notices share the same format.
_GNU = {
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
}

# Full names of the Creative Commons 4.0 licences, keyed by short name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}


def templates_by_license() -> dict[str, list[str]]:
    """Return the templates for each licence, with the SPDX tag first and the most complete text last."""
    templates = dict(_LICENSE_TEXTS)
    for spdx_id, (name, version, date) in _GNU.items():
        templates[spdx_id] = [
            f"Licensed under the {name}, version {version}.",
            f"{name} Version {version}, {date}",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
            f"published by the Free Software Foundation, either version {version} of the License, or (at your option) "
            "any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY "
            "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See "
            f"the {name} for more details.",
        ]
    for short_name, full_name in _CREATIVE_COMMONS.items():
        templates[f"CC-{short_name}-4.0"] = [
            f"Licensed under CC {short_name} 4.0.",
            f"This work is licensed under a Creative Commons {full_name} 4.0 International License.",
        ]
    return {
        spdx_id: [f"SPDX-License-Identifier: {spdx_id}", *texts]
        for spdx_id, texts in templates.items()
    }


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return ``templates_by_license()`` as a DataFrame with ``license`` and ``text`` columns."""
    rows = [
        F.struct(F.lit(spdx_id).alias("license"), F.lit(text).alias("text"))
        for spdx_id, texts in templates_by_license().items()
        for text in texts
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))
