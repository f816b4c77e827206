"""License notices, headers and full texts used as templates for license detection."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

# Maps each SPDX identifier to its short notices and the opening words of its published header or grant.
NOTICES = {
    "AGPL-3.0": ["under the terms of the GNU Affero General Public License"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "licenses this file to you under the Apache License, Version 2.0",
    ],
    "BSD-3-Clause": [
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission"
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0",
        "Creative Commons Attribution 4.0 International",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": [
        "licensed under the GNU General Public License, version 2",
        "the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    ],
    "GPL-3.0": [
        "licensed under the GNU General Public License, version 3",
        "the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted"
    ],
    "LGPL-3.0": [
        "the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of "
        "the License"
    ],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
    # All BSD variants start with this sentence, so it cannot identify a specific variant on its own.
    "LicenseRef-BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}


def _format_gnu_header(name: str, version: str) -> str:
    return (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
        f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
        "later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
        f"without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} "
        f"for more details. You should have received a copy of the {name} along with this program. If not, see "
        "<https://www.gnu.org/licenses/>."
    )


# Standard source file headers, without their copyright lines.
HEADERS = {
    "AGPL-3.0": _format_gnu_header("GNU Affero General Public License", "3"),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License."
    ),
    "GPL-2.0": _format_gnu_header("GNU General Public License", "2"),
    "GPL-3.0": _format_gnu_header("GNU General Public License", "3"),
    "LGPL-2.1": _format_gnu_header("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _format_gnu_header("GNU Lesser General Public License", "3"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
}


def load_license_texts() -> dict[str, str]:
    """Load the full license texts bundled with the package, keyed by SPDX identifier."""
    paths = sorted(
        (files(__package__) / "license_texts").iterdir(), key=lambda path: path.name
    )
    return {
        path.name.removesuffix(".txt"): path.read_text(encoding="utf-8")
        for path in paths
    }


def build_license_templates(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of (`license`, `text`) templates from the notices, headers and full texts."""
    templates = [
        (spdx_id, text) for spdx_id, texts in NOTICES.items() for text in texts
    ]
    templates += [*HEADERS.items(), *load_license_texts().items()]
    rows = (
        struct(lit(spdx_id).alias("license"), lit(text).alias("text"))
        for spdx_id, text in templates
    )
    return spark.range(1, numPartitions=1).select(inline(array(*rows)))
