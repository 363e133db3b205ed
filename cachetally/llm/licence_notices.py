"""Reference text for training the licence classifier and confirming its predictions."""

# Common licence names and distinctive passages, by licence family.
LICENCE_NAMES = {
    "Apache": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
        "Apache Software License",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "BSD License",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "BSD-style license",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "CC-BY-SA": ("CC BY-SA", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike"),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "AGPL": (
        "GNU Affero General Public License",
        "GNU AGPL",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU LGPL",
        "SPDX-License-Identifier: LGPL-2.1",
    ),
    "MIT": ("MIT License", "MIT-style license", "SPDX-License-Identifier: MIT"),
    "MPL": ("Mozilla Public License", "MPL 2.0", "SPDX-License-Identifier: MPL-2.0"),
    "public-domain": ("CC0 1.0 Universal", "CC0 Public Domain Dedication"),
}
LICENCE_PASSAGES = {
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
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
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
}

# Sentence templates that take a licence name.
NOTICE_TEMPLATES = (
    "{}",
    "License: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Text is available under a {}; additional terms may apply.",
    "Distributed under the terms of the {}, see the file LICENSE.",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {} as published by the Free Software Foundation",
    "Copyright 2020 the authors. Use of this source code is governed by the {}.",
)

# Negative examples: licences outside the known families, with a placeholder for the name, and
# prose that only resembles a notice.
NAME_PLACEHOLDER = "anyname"
OTHER_LICENCE_NAMES = (
    f"{NAME_PLACEHOLDER} License",
    f"{NAME_PLACEHOLDER} Public License, Version 2.0",
    f"{NAME_PLACEHOLDER} License 4.0",
    f"{NAME_PLACEHOLDER} General License, version 3",
    f"{NAME_PLACEHOLDER}-style license",
    f"SPDX-License-Identifier: {NAME_PLACEHOLDER}-1.0",
)
HARD_NEGATIVES = (
    "She studied at MIT and got her driving license there.",
    "Er kam mit dem Zug und sprach mit uns.",
    "The Apache server was upgraded to version 2.0 last week.",
    "A gnu was shown to the general public.",
    "Send it by mail and cc the team by Friday.",
    "All seats are reserved, and the rights were sold.",
    "The creative use of the commons is a matter of attribution.",
    "BSD and Mozilla both run on this machine.",
    "A public server in this domain was released.",
)
