"""License statements found by their sentences: known sentences first, then rules over their order.

Known sentences are recognised by their words, also where they are wrapped over several lines, with
or without comment marks. A rule names the
sentences of a licence statement in their order, and holds where a text has them one after
another, with no other known sentence between them.
"""

from __future__ import annotations

import re
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.sources.tables import read_source

_GNU = ("This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} Public "
        "License as published by the Free Software Foundation, either version {2} of the License, or (at your option) "
        "any later version.")
_HOPE = ("This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
         "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.")
#: Known licence sentences by identifier, in their normal form or not. ``*`` stands for one to ten words, such as a name.
SENTENCES = {
    "apache-2-short": "Licensed under the Apache License, Version 2.0.",
    "apache-2-grant": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                      "except in compliance with the License.",
    "apache-2-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "mit-short": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the Software.",
    "gpl-3-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": _GNU.format("program", "General", "3"),
    "gpl-hope": _HOPE.format("program"),
    "gpl-2-free": _GNU.format("program", "General", "2"),
    "agpl-free": _GNU.format("program", "Affero General", "3"),
    "lgpl-3-free": _GNU.format("program", "Lesser General", "3"),
    "lgpl-3-library-free": _GNU.format("library", "Lesser General", "3"),
    "lgpl-2.1-free": _GNU.format("library", "Lesser General", "2.1"),
    "lgpl-hope": _HOPE.format("library"),
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                 "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                 "subject to the following conditions:",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
                  "the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution.",
    "bsd-names": "Neither the name of * nor the names of its contributors may be used to endorse or promote products "
                 "derived from this software without specific prior written permission.",
    "bsd-disclaimer": "THIS SOFTWARE IS PROVIDED BY * \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT "
                      "NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE "
                      "ARE DISCLAIMED.",
    "mpl-2-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "reserved": "All rights reserved.",
    "copyright-reserved": "Copyright * All rights reserved.",
    "cc-by-nc-4-short": "Licensed under CC BY-NC 4.0.",
    "cc-by-4-short": "Licensed under CC BY 4.0.",
    "cc-by-sa-4-short": "Licensed under CC BY-SA 4.0.",
    "spdx-mit": "SPDX-License-Identifier: MIT",
    "spdx-apache-2": "SPDX-License-Identifier: Apache-2.0",
    "spdx-gpl-3": "SPDX-License-Identifier: GPL-3.0-or-later",
    "spdx-gpl-2": "SPDX-License-Identifier: GPL-2.0-or-later",
    "spdx-lgpl-2.1": "SPDX-License-Identifier: LGPL-2.1-or-later",
    "spdx-lgpl-3": "SPDX-License-Identifier: LGPL-3.0-or-later",
    "spdx-agpl-3": "SPDX-License-Identifier: AGPL-3.0-or-later",
    "spdx-bsd-2": "SPDX-License-Identifier: BSD-2-Clause",
    "spdx-bsd-3": "SPDX-License-Identifier: BSD-3-Clause",
    "spdx-mpl-2": "SPDX-License-Identifier: MPL-2.0",
}
#: Ordered rules: the sentences that make up a statement, and its licence.
RULES = (
    (("apache-2-short",), "Apache-2.0"), (("apache-2-grant", "apache-2-copy"), "Apache-2.0"),
    (("spdx-apache-2",), "Apache-2.0"), (("mit-short",), "MIT"), (("mit-licensed",), "MIT"),
    (("mit-notice",), "MIT"), (("spdx-mit",), "MIT"), (("gpl-3-short",), "GPL-3.0"),
    (("gpl-free", "gpl-hope"), "GPL-3.0-or-later"), (("spdx-gpl-3",), "GPL-3.0-or-later"),
    (("cc-by-nc-4-short",), "CC-BY-NC-4.0"), (("cc-by-4-short",), "CC-BY-4.0"), (("cc-by-sa-4-short",), "CC-BY-SA-4.0"),
    (("mit-grant",), "MIT"), (("gpl-2-free", "gpl-hope"), "GPL-2.0-or-later"), (("spdx-gpl-2",), "GPL-2.0-or-later"),
    (("agpl-free", "gpl-hope"), "AGPL-3.0-or-later"), (("spdx-agpl-3",), "AGPL-3.0-or-later"),
    (("lgpl-3-free", "gpl-hope"), "LGPL-3.0-or-later"), (("lgpl-3-library-free", "lgpl-hope"), "LGPL-3.0-or-later"),
    (("spdx-lgpl-3",), "LGPL-3.0-or-later"), (("lgpl-2.1-free", "lgpl-hope"), "LGPL-2.1-or-later"),
    (("spdx-lgpl-2.1",), "LGPL-2.1-or-later"), (("bsd-grant", "bsd-source", "bsd-binary", "bsd-disclaimer"), "BSD-2-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), "BSD-3-Clause"), (("spdx-bsd-2",), "BSD-2-Clause"),
    (("spdx-bsd-3",), "BSD-3-Clause"), (("mpl-2-terms",), "MPL-2.0"), (("spdx-mpl-2",), "MPL-2.0"),
    (("reserved",), "All rights reserved"), (("copyright-reserved",), "All rights reserved"),
)


#: What may stand between two words of a sentence: no letter or digit, but comment words at a line's start.
_GAP = r"[^\p{L}\p{N}]++(?:(?<=\n)(?:dnl|rem)[^\p{L}\p{N}]++)*+"


def normal_sentence(sentence: Column) -> Column:
    """Lower case, with one space for all that stands between words, and ``http`` for ``https``."""
    spaced = F.trim(F.regexp_replace(F.lower(sentence), _GAP, " "))
    return F.regexp_replace(spaced, r"\bhttps\b", "http")


def _normal(sentence: str) -> str:
    return re.sub(r"\bhttps\b", "http", re.sub(r"[^a-z0-9*]+", " ", sentence.lower()).strip())


def _pattern(sentences: list[str]) -> str:
    """A regular expression for normal sentences, between line ends or sentence marks."""
    longest_first = sorted(sentences, key=lambda s: (-len(s), s))
    special = {"http": "https?", "*": rf"[\p{{L}}\p{{N}}]++(?:{_GAP}[\p{{L}}\p{{N}}]++){{0,9}}?"}
    words = "|".join(_GAP.join(special.get(w, w) for w in s.split()) for s in longest_first)
    end = r"(?=[^\p{L}\p{N}\n]*+(?:\n|$)|[^\p{L}\p{N}\s]*+(?<=[.!?:])\s)"
    # the way back to the sentence's start is looked at last, as it is the costliest test
    start = r"(?<=(?:^|\n|[.!?:]\s)(?:dnl|rem)?[^\p{L}\p{N}\n]{0,80})"
    return rf"(?i)(?<![\p{{L}}\p{{N}}])(?=(?:{words})(?![\p{{L}}\p{{N}}]){end}){start}(?:{words})(?![\p{{L}}\p{{N}}]){end}"


def scan_licenses(documents: DataFrame, sentences: dict[str, str] | None = None,
                  rules: tuple[tuple[tuple[str, ...], str], ...] = RULES) -> DataFrame:
    """Licence statements of every row of ``documents(doc_id, text, ...)``.

    Returns ``doc_id, sentence_ids, licenses``: the known sentences in text order, and the distinct
    licences whose rules hold, in alphabetical order; both are empty arrays where there are none,
    also for null and empty texts. Sentences stand between line ends, or ``.``, ``!``, ``?`` or
    ``:`` before white space, and can run over any number of lines. Null and repeated doc_ids are carried along; other columns are ignored. The
    sentences and rules are short lists of plain ASCII text that become part of the query.
    """
    sentences = SENTENCES if sentences is None else sentences
    normal = {k: _normal(v) for k, v in sentences.items()}
    known = F.create_map(*[F.lit(x) for x in chain.from_iterable((v, k) for k, v in normal.items())])
    named = {k: "^" + v.replace("*", ".+") + "$" for k, v in normal.items() if "*" in v}
    identify = lambda s: F.coalesce(F.try_element_at(known, s), *[F.when(s.rlike(v), F.lit(k)) for k, v in named.items()])
    pattern = _pattern(list(normal.values()))
    likely = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(pattern), F.lit(0))
    ids = F.filter(F.transform(likely, lambda s: identify(normal_sentence(s))),
                   lambda i: i.isNotNull())
    found = documents.select("doc_id", ids.alias("sentence_ids"))
    line = F.concat(F.lit(" "), F.array_join("sentence_ids", "  "), F.lit(" "))
    held = F.array(*[F.when(line.contains(" " + "  ".join(rule) + " "), F.lit(name)) for rule, name in rules])
    return found.select("doc_id", "sentence_ids",
                        F.array_sort(F.array_distinct(F.filter(held, lambda x: x.isNotNull()))).alias("licenses"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence sentences and licences of every document."""
    return scan_licenses(read_source(spark, source_dir, "documents"))
