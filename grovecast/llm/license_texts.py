"""Text templates used to train the license classifier and confirm its predictions."""

from itertools import product

UNKNOWN = "unknown"

# Notice sentences with a placeholder for the license name.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "This software is distributed under the terms of {}.",
    "Content is available under {} unless otherwise noted.",
    "Use of this source code is governed by {}.",
    "Published under {}.",
)
# Tags that are followed by an SPDX identifier.
TAG_TEMPLATES = ("SPDX-License-Identifier: {}", "License: {}")

# Common license names, by family.
LICENSE_NAMES = {
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL", "the AGPLv3"),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
        "the Apache License",
    ),
    "BSD": ("the BSD License", "the BSD 3-Clause License", "a BSD-style license"),
    "CC-BY": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "EPL": ("the Eclipse Public License 2.0", "the EPL"),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "the GPLv2",
        "the GPLv3",
    ),
    "ISC": ("the ISC License",),
    "LGPL": ("the GNU Lesser General Public License", "the GNU LGPL", "the LGPLv3"),
    "MIT": ("the MIT License", "an MIT-style license", "the Expat License"),
    "MPL": ("the Mozilla Public License, v. 2.0", "the MPL 2.0"),
    "public-domain": ("CC0 1.0 Universal", "the Unlicense"),
}

# SPDX identifiers, by family.
SPDX_IDENTIFIERS = {
    "AGPL": ("AGPL-3.0",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "EPL": ("EPL-2.0",),
    "GPL": ("GPL-2.0", "GPL-3.0-or-later"),
    "ISC": ("ISC",),
    "LGPL": ("LGPL-2.1",),
    "MIT": ("MIT",),
    "MPL": ("MPL-2.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

# Distinctive excerpts from the license texts and their standard headers.
LICENSE_EXCERPTS = {
    "AGPL": (
        "you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "GPL": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "LGPL": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright 2020. All rights reserved.",
        "Copyright (c) 2020. All rights reserved.",
        "Copyright 2020 The Authors. All rights reserved.",
        "All rights reserved worldwide.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
}

# Boilerplate that often precedes a notice but does not indicate its family.
PREAMBLES = ("Copyright 2020 The Authors.", "Copyright (c) 2020. All rights reserved.")

# Synthetic negatives: unrecognized license names, and prose that shares vocabulary with notices.
UNKNOWN_LICENSE_NAMES = (
    "the Harbor License",
    "the Quill Public License, Version 2.0",
    "a commercial license",
    "a separate agreement",
    "a pen name",
    "state law",
)
HARD_NEGATIVES = (
    "A driving license is required.",
    "Researchers at MIT published the work.",
    "The Apache helicopter was released for use.",
    "The gnu is an antelope.",
    "The general public may use the file free of charge.",
    "Some rights are reserved to the states.",
    "All seats are reserved.",
    "Mozilla released version 2.0 of the software.",
    "The eclipse was a public event.",
    "Permission was granted to copy the documentation.",
    "Creative work on the commons needs attribution.",
    "The license expired and the terms were not published.",
    "The domain is available.",
)


def templates() -> list[tuple[str, str]]:
    """Return all known license templates as (family, text) pairs."""
    notices = [
        (family, template.format(name))
        for formats, names_by_family in (
            (NOTICE_TEMPLATES, LICENSE_NAMES),
            (TAG_TEMPLATES, SPDX_IDENTIFIERS),
        )
        for family, names in names_by_family.items()
        for template, name in product(formats, names)
    ]
    return notices + [
        (family, text) for family, texts in LICENSE_EXCERPTS.items() for text in texts
    ]


def build_negative_examples() -> list[tuple[str, str]]:
    """Return (family, text) pairs for the unknown class."""
    notices = [
        template.format(name)
        for template, name in product(
            (*NOTICE_TEMPLATES, *TAG_TEMPLATES), UNKNOWN_LICENSE_NAMES
        )
    ]
    return [(UNKNOWN, text) for text in (*notices, *HARD_NEGATIVES)]
