"""Notices and standard paragraphs used as templates to detect common licences."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A template `text`, with the SPDX id (`license`) and category (`terms`) of its licence."""

    license: str
    terms: str
    text: str


_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: Redistributions of
    source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
    be used to endorse or promote products derived from this software without specific prior written
    permission."""


def _build_gnu_texts(name: str, version: str) -> list[str]:
    header = f"""is free software: you can redistribute it and/or modify it under the terms of the
        GNU {name} Public License as published by the Free Software Foundation, either version
        {version} of the License"""
    return [f"GNU {name} Public License, version {version}", header]


def _build_creative_commons_texts(code: str, name: str) -> list[str]:
    return [
        f"CC {code} 4.0",
        f"Creative Commons {name} 4.0",
        f"creativecommons.org/licenses/{code}/4.0",
    ]


_LICENSE_TEXTS = {
    ("MIT", "permissive"): [
        "under the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ],
    ("Apache-2.0", "permissive"): [
        "Apache License, Version 2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ],
    ("BSD-2-Clause", "permissive"): ["BSD 2-Clause License", _BSD_CONDITIONS],
    ("BSD-3-Clause", "permissive"): [
        "BSD 3-Clause License",
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}",
    ],
    ("ISC", "permissive"): [
        "under the ISC License",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ],
    ("Unlicense", "public_domain"): [
        "This is free and unencumbered software released into the public domain."
    ],
    ("CC0-1.0", "public_domain"): [
        "CC0 1.0 Universal",
        "creativecommons.org/publicdomain/zero/1.0",
    ],
    ("MPL-2.0", "copyleft"): [
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    ("GPL-2.0", "copyleft"): _build_gnu_texts("General", "2"),
    ("GPL-3.0", "copyleft"): _build_gnu_texts("General", "3"),
    ("LGPL-2.1", "copyleft"): _build_gnu_texts("Lesser General", "2.1"),
    ("LGPL-3.0", "copyleft"): _build_gnu_texts("Lesser General", "3"),
    ("AGPL-3.0", "copyleft"): _build_gnu_texts("Affero General", "3"),
    ("CC-BY-4.0", "permissive"): _build_creative_commons_texts("BY", "Attribution"),
    ("CC-BY-SA-4.0", "copyleft"): _build_creative_commons_texts(
        "BY-SA", "Attribution-ShareAlike"
    ),
    ("CC-BY-ND-4.0", "no_derivatives"): _build_creative_commons_texts(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    ("CC-BY-NC-4.0", "non_commercial"): _build_creative_commons_texts(
        "BY-NC", "Attribution-NonCommercial"
    ),
    ("CC-BY-NC-SA-4.0", "non_commercial"): _build_creative_commons_texts(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    ("CC-BY-NC-ND-4.0", "non_commercial"): _build_creative_commons_texts(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
}

TEMPLATES = (
    *[
        LicenseTemplate(spdx_id, terms, text)
        for (spdx_id, terms), texts in _LICENSE_TEXTS.items()
        for text in (*texts, f"License-Identifier: {spdx_id}")
    ],
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved"
    ),
)
