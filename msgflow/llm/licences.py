"""Recognise licences by the sentences that state them.

Each known sentence has an identifier.  A text is split into sentences, these
are normalised and looked up, and the identifiers found, in the order of the
text, are matched against rules: sequences of identifiers that together state a
licence.  Longer and more specific rules come first and use up what they match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for any words, or none, in a known sentence: a name or an address.
ANY = "<any>"

#: Identifiers and the public licence sentences that they stand for; colons and semicolons end a sentence too.
SENTENCES = [
    ("apache-2", "Licensed under the Apache License, Version 2.0."),
    ("apache-2", "This project is licensed under the Apache License, Version 2.0."),
    ("apache-2-grant", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("apache-comply", "you may not use this file except in compliance with the License."),
    ("mit", "Released under the MIT License."),
    ("mit", "Licensed under the MIT License."),
    ("mit", "This project is licensed under the MIT License."),
    ("mit", "This software is released under the MIT License."),
    ("permission-granted", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                           'documentation files (the "Software"), to deal in the Software without restriction, including without '
                           "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
                           "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("notice-included", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("isc-permission", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                       "provided that the above copyright notice and this permission notice appear in all copies."),
    ("bsd-permission", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("bsd-source", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."),
    ("bsd-binary", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
                   "disclaimer in the documentation and/or other materials provided with the distribution."),
    ("bsd-advertise", "All advertising materials mentioning features or use of this software must display the following acknowledgement:"),
    # The holder's name comes first and may end the sentence early, as "Inc." does, so only what follows it is compared.
    ("bsd-endorse", f"{ANY} may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("bsd-endorse", f"{ANY} may not be used to endorse or promote products derived from this software without specific prior written permission."),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl-3", "Licensed under the GNU General Public License, version 3."),
    ("gpl-2", "Licensed under the GNU General Public License, version 2."),
    ("gpl-3-or-later", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
                       "Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("gpl-redistribute", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
                         "Free Software Foundation;"),
    ("version-2-or-later", "either version 2 of the License, or (at your option) any later version."),
    ("version-2.1-or-later", "either version 2.1 of the License, or (at your option) any later version."),
    ("version-3-or-later", "either version 3 of the License, or (at your option) any later version."),
    ("lgpl-redistribute", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
                          "the Free Software Foundation;"),
    ("lgpl-redistribute", "you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by "
                          "the Free Software Foundation;"),
    ("lgpl-2.1-or-later", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
                          "the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version."),
    ("lgpl-3-or-later", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
                        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("lgpl-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("lgpl-3", "Licensed under the GNU Lesser General Public License, version 3."),
    ("agpl-redistribute", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
                          "the Free Software Foundation;"),
    ("agpl-3-or-later", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
                        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("agpl-3", "Licensed under the GNU Affero General Public License, version 3."),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-4", "Licensed under CC BY 4.0."),
    ("cc-by-4", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa-4", "Licensed under CC BY-SA 4.0."),
    ("cc-by-sa-4", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nc-4", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc-4", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-nd-4", "Licensed under CC BY-ND 4.0."),
    ("cc-by-nd-4", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("cc-by-nc-sa-4", "Licensed under CC BY-NC-SA 4.0."),
    ("cc-by-nc-sa-4", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("cc-by-nc-nd-4", "Licensed under CC BY-NC-ND 4.0."),
    ("cc-by-nc-nd-4", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("cc0", "This work is dedicated to the public domain under CC0 1.0."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("boost", "Distributed under the Boost Software License, Version 1.0."),
    ("boost", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
              'documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the '
              "Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to "
              "do so, all subject to the following:"),
    ("zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
             "redistribute it freely, subject to the following restrictions:"),
    ("zlib", "Licensed under the zlib License."),
    ("epl-1", f"This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 {ANY}"),
    ("epl-2", f"This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 {ANY}"),
    ("epl-2", f"This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0 {ANY}"),
    ("epl-2", f"This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0 {ANY}"),
    ("reserved", "All rights reserved."),
]

#: Sequences of identifiers and the licence that each states, in order of precedence.
RULES = [
    (["bsd-permission", "bsd-source", "bsd-binary", "bsd-advertise", "bsd-endorse"], "BSD-4-Clause"),
    (["bsd-permission", "bsd-source", "bsd-binary", "bsd-endorse"], "BSD-3-Clause"),
    (["bsd-permission", "bsd-source", "bsd-binary"], "BSD-2-Clause"),
    (["permission-granted", "notice-included"], "MIT"),
    (["apache-2-grant", "apache-comply"], "Apache-2.0"),
    (["isc-permission"], "ISC"),
    (["gpl-3-or-later"], "GPL-3.0-or-later"),
    (["gpl-redistribute", "version-3-or-later"], "GPL-3.0-or-later"),
    (["gpl-redistribute", "version-2-or-later"], "GPL-2.0-or-later"),
    (["lgpl-3-or-later"], "LGPL-3.0-or-later"),
    (["lgpl-redistribute", "version-3-or-later"], "LGPL-3.0-or-later"),
    (["lgpl-2.1-or-later"], "LGPL-2.1-or-later"),
    (["lgpl-redistribute", "version-2.1-or-later"], "LGPL-2.1-or-later"),
    (["lgpl-redistribute", "version-2-or-later"], "LGPL-2.0-or-later"),
    (["agpl-3-or-later"], "AGPL-3.0-or-later"),
    (["agpl-redistribute", "version-3-or-later"], "AGPL-3.0-or-later"),
    (["agpl-3"], "AGPL-3.0-only"),
    (["lgpl-3"], "LGPL-3.0-only"),
    (["lgpl-2.1"], "LGPL-2.1-only"),
    (["gpl-3"], "GPL-3.0-only"),
    (["gpl-2"], "GPL-2.0-only"),
    (["mpl-2"], "MPL-2.0"),
    (["apache-2"], "Apache-2.0"),
    (["apache-2-grant"], "Apache-2.0"),
    (["mit"], "MIT"),
    (["unlicense"], "Unlicense"),
    (["boost"], "BSL-1.0"),
    (["zlib"], "Zlib"),
    (["epl-2"], "EPL-2.0"),
    (["epl-1"], "EPL-1.0"),
    (["cc-by-nc-sa-4"], "CC-BY-NC-SA-4.0"),
    (["cc-by-nc-nd-4"], "CC-BY-NC-ND-4.0"),
    (["cc-by-nc-4"], "CC-BY-NC-4.0"),
    (["cc-by-nd-4"], "CC-BY-ND-4.0"),
    (["cc-by-sa-4"], "CC-BY-SA-4.0"),
    (["cc-by-4"], "CC-BY-4.0"),
    (["cc0"], "CC0-1.0"),
]

#: SPDX tags name a licence outright: ``SPDX-License-Identifier: MIT``.
TAG = "SPDX license identifier "
TAGGED = sorted({licence for _, licence in RULES})
SENTENCES += [(f"tag-{licence}", TAG + licence) for licence in TAGGED]
RULES += [([f"tag-{licence}"], licence) for licence in TAGGED]

#: Further names of licences that a statement such as "This project is licensed under the terms of ..." can end with.
SENTENCES += [(name, f"Licensed under the {licence}.") for name, licence in [
    ("mit", "MIT"), ("apache-2", "Apache License, Version 2.0"), ("apache-2", "Apache License 2.0"), ("apache-2", "Apache 2.0 License"),
    ("gpl-3", "GNU General Public License v3.0"), ("gpl-2", "GNU General Public License v2.0"), ("mpl-2", "Mozilla Public License 2.0"),
    ("boost", "Boost Software License 1.0"), ("unlicense", "Unlicense"),
]]

#: Every known sentence holds one of these words; texts without any need no closer look.  Two words can stand on two lines.
CLUES = (
    r"(?i)licen[sc]e|permission|redistribution|copyright|free[^\p{L}]+software|public[^\p{L}]+domain"
    r"|rights[^\p{L}]+reserved|advertising[^\p{L}]+materials"
)

#: A sentence ends at closing punctuation before a blank, unless a single letter stands before it, at an empty line, and around
#: a line that is a sentence by itself: it begins with a capital and ends with a full stop.
_ENDS = r"(?<=\p{L}{2}[.:;!?]|\P{L}[.:;!?])\s+|\n\s*\n|\n(?=[^\p{L}\n]*\p{Lu}[^\n]*\.[ \t\r]*(?:\n|$))"


#: What a statement says before the licence's name, and where it points to after it.
_OPENING = r"^(?:this [a-z]+ is )?(?:licensed|released|distributed) under (?:the terms of )?(?:the )?"
_POINTER = r"^(under .*?) (?:please )?see (?:the )?(?:accompanying )?(?:file )?licen[sc]e\b.*$"


def normalised(sentence: Column) -> Column:
    """Lower case, with runs of anything but letters, digits and inner points as one blank.

    Statements that a work is under a licence all begin with "under" and end with the licence's name.
    """
    words = F.trim(F.regexp_replace(F.lower(sentence), r"(?:[^\p{L}\p{N}.]|\.(?!\p{N}))+", " "))
    return F.regexp_replace(F.regexp_replace(words, _OPENING, "under "), _POINTER, "$1")


def sentence_ids(text: Column) -> Column:
    """The identifiers of the known sentences of a text, in order."""
    whole = [(name, sentence) for name, sentence in SENTENCES if ANY not in sentence]
    # Several statements read the same once normalised.
    entries = F.array_distinct(F.array(*[F.struct(normalised(F.lit(sentence)), F.lit(name)) for name, sentence in whole]))
    known = F.map_from_entries(entries)
    open_ended = [(name, *sentence.split(ANY)) for name, sentence in SENTENCES if ANY in sentence]

    def identify(s: Column) -> Column:
        fits = [
            F.when(F.startswith(s, normalised(F.lit(start))) & F.endswith(s, normalised(F.lit(end))), F.lit(name))
            for name, start, end in open_ended
        ]
        return F.coalesce(F.try_element_at(known, s), *fits)

    # A tag is a sentence by itself, though a colon stands in it.
    text = F.regexp_replace(text, r"SPDX-License-Identifier:[ \t]*([\w.-]*\w)", f"\n\n{TAG}$1\n\n")
    return F.filter(F.transform(F.transform(F.split(text, _ENDS), normalised), identify), lambda i: i.isNotNull())


def stated_licences(ids: Column) -> Column:
    """The licences that a sequence of identifiers states, each once, in order of precedence."""
    rules = F.array(*[
        F.struct(F.lit(" " + "  ".join(sequence) + " ").alias("sequence"), F.lit(licence).alias("licence")) for sequence, licence in RULES
    ])
    text = F.concat(F.lit(" "), F.concat_ws("  ", ids), F.lit(" "))
    start = F.struct(text.alias("left"), F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        hit = F.contains(state["left"], rule["sequence"])
        return F.struct(
            F.when(hit, F.replace(state["left"], rule["sequence"], F.lit(" | "))).otherwise(state["left"]).alias("left"),
            F.when(hit, F.array_append(state["found"], rule["licence"])).otherwise(state["found"]).alias("found"),
        )

    return F.aggregate(rules, start, apply, lambda state: F.array_distinct(state["found"]))


def scan_licences(docs: DataFrame) -> DataFrame:
    """The licences stated in each document: ``doc_id, licences, sentences``.

    ``licences`` lists SPDX identifiers and ``sentences`` the identifiers of all known
    sentences in order.  Both are empty for null texts, empty texts and texts
    without a known sentence.  Known sentences that no rule uses, such as a claim of
    all rights, state no licence but are listed.  Rows never leave their task.
    """
    none = F.array().cast("array<string>")
    found = docs.select(
        "doc_id", F.when(F.col("text").rlike(CLUES), sentence_ids(F.col("text"))).otherwise(none).alias("sentences")
    )
    return found.select(
        "doc_id", F.when(F.size("sentences") > 0, stated_licences(F.col("sentences"))).otherwise(none).alias("licences"), "sentences"
    )
