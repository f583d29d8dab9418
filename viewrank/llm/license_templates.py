"""Full texts, standard notices and titles of common licenses, keyed by SPDX identifier."""

from importlib.resources import files

PROPRIETARY = "LicenseRef-All-Rights-Reserved"


def _gnu_notices(name: str, version: str, date: str) -> tuple[str, ...]:
    return (
        f"Licensed under the {name}, version {version}.",
        f"{name} Version {version}, {date}",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the {name} as published by the Free Software Foundation, either version {version} of "
        "the License, or (at your option) any later version.",
    )


def _creative_commons_notices(code: str, name: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {code} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        f"Creative Commons {name} 4.0 International Public License",
    )


_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)

_NOTICES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": _gnu_notices(
        "GNU Affero General Public License", "3", "19 November 2007"
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.", _BSD_TERMS),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        f"{_BSD_TERMS} {_BSD_ENDORSEMENT}",
    ),
    "CC-BY-4.0": _creative_commons_notices("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_notices("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _creative_commons_notices("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0 Universal.",),
    "GPL-2.0": _gnu_notices("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu_notices("GNU General Public License", "3", "29 June 2007"),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    "LGPL-2.1": _gnu_notices(
        "GNU Lesser General Public License", "2.1", "February 1999"
    ),
    "LGPL-3.0": _gnu_notices("GNU Lesser General Public License", "3", "29 June 2007"),
    "MIT": (
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    PROPRIETARY: ("All rights reserved.", "Copyright (c). All rights reserved."),
}

# Full license texts in their standard formatting, without the copyright holder line.
FULL_TEXTS: dict[str, str] = {
    name: file.read_text(encoding="utf-8")
    for name in _NOTICES
    if (file := files(__package__) / "license_texts" / f"{name}.txt").is_file()
}

# Reference texts for each license. The SPDX tag is added as an extra template at index time.
LICENSE_TEMPLATES: dict[str, tuple[str, ...]] = _NOTICES | {
    name: (text, *_NOTICES[name]) for name, text in FULL_TEXTS.items()
}

_END_OF_TERMS = "end of terms and conditions"

# Maps the start marker of an embedded license text to its end markers, in order of preference.
FULL_TEXT_DELIMITERS: dict[str, tuple[str, ...]] = {
    "apache license version 2 0 january 2004": (_END_OF_TERMS,),
    "redistribution and use in source and binary forms": (
        "possibility of such damage",
    ),
    "creative commons attribution sharealike 4 0 international public license by exercising": (
        "processes of any jurisdiction or authority",
    ),
    "the laws of most jurisdictions throughout the world": (
        "this cc0 or use of the work",
    ),
    "gnu general public license version 2 june 1991": (
        "instead of this license",
        _END_OF_TERMS,
    ),
    "gnu general public license version 3 29 june 2007": (
        "why not lgpl html",
        _END_OF_TERMS,
    ),
    "permission to use copy modify and": ("performance of this software",),
    "gnu lesser general public license version 2 1 february": (
        "all there is to it",
        _END_OF_TERMS,
    ),
    "gnu lesser general public license version 3 29 june": (
        "choose that version for the library",
    ),
    "permission is hereby granted free of charge": ("dealings in the software",),
    "mozilla public license version 2 0 1 definitions": (
        "as defined by the mozilla public",
    ),
    "this is free and unencumbered software": (
        "unlicense org",
        "dealings in the software",
    ),
}
