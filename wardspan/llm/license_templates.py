"""Standard notices and opening text of common public licenses, keyed by SPDX identifier.

Braces mark phrases that distinguish a license from similar ones. A match must contain all of them.
"""

from itertools import product

_GNU_VERSIONS = {
    "GPL-1.0": ("1", "General"),
    "GPL-2.0": ("2", "General"),
    "GPL-3.0": ("3", "General"),
    "LGPL-2.0": ("2", "Lesser General", "Library General"),
    "LGPL-2.1": ("2.1", "Lesser General"),
    "LGPL-3.0": ("3", "Lesser General"),
    "AGPL-3.0": ("3", "Affero General"),
}
_GNU_NOTICE_TEMPLATES = (
    "under the {GNU %s} Public License, {version %s}",
    "under the terms of the {GNU %s} Public License {version %s}",
    "is free software: you can redistribute it and/or modify it under the terms of the {GNU %s}"
    " Public License as published by the Free Software Foundation, either {version %s}",
)

_CREATIVE_COMMONS_VERSIONS = "1.0", "2.0", "2.5", "3.0", "4.0"
_CREATIVE_COMMONS_TERMS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs"],
    "BY-NC": ["Attribution-NonCommercial"],
    "BY-NC-SA": [
        "Attribution-NonCommercial-ShareAlike",
        "Attribution-NonCommercial-Share Alike",
    ],
    "BY-NC-ND": [
        "Attribution-NonCommercial-NoDerivatives",
        "Attribution-NonCommercial-NoDerivs",
    ],
}

_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met:"
)
_BSD_CLAUSES = (
    "Redistributions of {source code must retain} the above copyright notice, this list of"
    " conditions and the following disclaimer. Redistributions in {binary form must reproduce} the"
    " above copyright notice, this list of conditions and the following disclaimer in the"
    " documentation and/or other materials provided with the distribution."
)
_BSD_ADVERTISING = (
    "All {advertising materials} mentioning features or use of this software must display the"
    " following acknowledgement: This product includes software developed by"
)
_BSD_ENDORSEMENT = (
    "nor the names of its contributors may be used to {endorse or promote} products derived from"
    " this software without specific prior written permission."
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
    " without fee is hereby"
)

_NOTICES = {
    "MIT": (
        "Released under the {MIT License}.",
        "Licensed under the {MIT License}.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    "MIT-0": ("{MIT No Attribution}",),
    "Apache-1.1": ("The {Apache Software} License, {Version 1.1}",),
    "Apache-2.0": (
        "Licensed under the {Apache License}, {Version 2.0}.",
        "licenses this file to you under the {Apache License}, {Version 2.0}",
    ),
    "BSD-2-Clause": (f"{_BSD_GRANT} {_BSD_CLAUSES}",),
    "BSD-3-Clause": (
        f"{_BSD_GRANT} {_BSD_CLAUSES} Neither the name of {_BSD_ENDORSEMENT}",
        _BSD_ENDORSEMENT,
    ),
    "BSD-4-Clause": (
        f"{_BSD_GRANT} {_BSD_CLAUSES} {_BSD_ADVERTISING} Neither the name of {_BSD_ENDORSEMENT}",
    ),
    "0BSD": (_ISC_GRANT + ' {granted. THE SOFTWARE} IS PROVIDED "AS IS"',),
    "ISC": (_ISC_GRANT + " {granted, provided} that the above copyright notice",),
    "MPL-1.1": (
        "The contents of this file are subject to the {Mozilla Public} License Version {1.1}",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the {Mozilla Public} License, v. {2.0}.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "CC0-1.0": ("{CC0 1.0} Universal",),
    **{
        spdx: tuple(
            notice % (name, version)
            for notice, name in product(_GNU_NOTICE_TEMPLATES, names)
        )
        for spdx, (version, *names) in _GNU_VERSIONS.items()
    },
    **{
        f"CC-{code}-{version}": (
            f"{{CC {code} {version}}}",
            *(
                f"Creative {{Commons {terms} {version}}}"
                for terms in _CREATIVE_COMMONS_TERMS[code]
            ),
        )
        for code, version in product(
            _CREATIVE_COMMONS_TERMS, _CREATIVE_COMMONS_VERSIONS
        )
    },
}

TEMPLATES: dict[str, tuple[str, ...]] = {
    "LicenseRef-All-Rights-Reserved": ("All rights reserved.",),
    "LicenseRef-BSD-Style": (_BSD_GRANT,),
    **{
        spdx: (*notices, f"SPDX-License-{{Identifier: {spdx}}}")
        for spdx, notices in _NOTICES.items()
    },
}
