"""License notices and license texts in texts, in DataFrame functions only.

Every word shingle of a text is looked up among those of all notices. What is
found is counted for each notice by itself, in overlapping windows twice as long
as the notice, so a notice that is there as a whole is always found, whatever
stands beside it. Licenses borrow from each other: one of which nothing is there
but what belongs to another that is there more fully is not reported.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names and wordings of common notices.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "MIT": "Released under the MIT License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}

#: Further wordings: the usual file headers, from where they no longer name the program, and references to a license.
HEADERS = {
    "AGPL-3.0": "is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "CC-BY-NC-ND-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    "CC-BY-NC-SA-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "CC-BY-ND-4.0": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    "GPL-2.0": "is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "GPL-3.0": "is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "LGPL-2.1": "is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "LGPL-3.0": "is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "MIT": "Licensed under the MIT License",
}

#: Words of a shingle, the share of a notice's shingles that must be there, the least words between the beginnings of two windows.
SHINGLE_WORDS, CONTAINED, STEP_WORDS = 5, 0.75, 32


def known_notices() -> list[tuple[str, str]]:
    """Name and wording of every notice, header and whole license text."""
    texts = sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files("motorshed.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt"))
    return [*NOTICES.items(), *HEADERS.items(), *texts]


def shingles(text: Column) -> Column:
    """Hashes of each run of words, lower-cased; words are runs of ASCII letters and digits."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit("[a-z0-9]+"), F.lit(0))
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    runs = F.arrays_zip(*(F.slice(hashes, k + 1, F.greatest(F.size(hashes) - SHINGLE_WORDS + 1, F.lit(0))).alias(f"w{k}") for k in range(SHINGLE_WORDS)))
    return F.transform(runs, lambda r: F.xxhash64(r))


def notice_shingles(like: DataFrame, notices: list[tuple[str, str]]) -> DataFrame:
    """One row for each notice and distinct shingle of it, with their number and the step of the notice's windows."""
    table = like.sparkSession.createDataFrame([(i, *n) for i, n in enumerate(notices)], "notice int, license string, wording string")
    table = table.select("notice", "license", shingles(F.col("wording")).alias("runs"))
    step = F.greatest(F.size("runs") + SHINGLE_WORDS - 1, F.lit(STEP_WORDS))
    return table.select("notice", "license", step.alias("step"), F.size(F.array_distinct("runs")).alias("wanted"), F.explode(F.array_distinct("runs")).alias("h"))


def license_notices(documents: DataFrame, notices: dict[str, str] | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find license notices and license texts in every text.

    Returns one row for each document and license it has: the id, ``license``,
    ``contained`` (largest share of a notice's shingles in one window) and ``at`` (number of the
    first word of the notice's first shingle in the first such window). Notices have at least five words.

    A null or empty text has none. Rows that repeat an id have one result; rows without an id
    are reported together under a null id. Other columns are not read.
    """
    known = notice_shingles(documents, list(notices.items()) if notices else known_notices())
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).withColumn("row", F.monotonically_increasing_id())
    # The outer form keeps Spark from computing all shingles a second time to filter by them.
    hits = texts.select("id", "row", F.posexplode_outer(shingles(F.col("text"))).alias("at", "h")).join(F.broadcast(known), "h")
    # A shingle lies in two windows, each two steps long.
    last = F.floor(F.col("at") / F.col("step"))
    windows = hits.withColumn("window", F.explode(F.array(last, last - 1))).groupBy("row", "id", "notice", "license", "wanted", "window")
    windows = windows.agg(F.collect_set("h").alias("found"), F.min("at").alias("at")).withColumn("contained", F.size("found") / F.col("wanted"))
    whole = windows.filter(F.col("contained") >= CONTAINED).groupBy("row", "id", "notice", "license")
    whole = whole.agg(F.max("contained").alias("contained"), F.min("at").alias("at"), F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"))
    together = whole.groupBy("row", "id").agg(F.collect_list(F.struct("license", "contained", "at", "found")).alias("all"))

    def borrowed(x: Column, y: Column) -> Column:
        """Whether x has nothing that y does not have, and y has more or is there more fully."""
        more = (F.size(y["found"]) > F.size(x["found"])) | (y["contained"] > x["contained"])
        return (x["license"] != y["license"]) & more & (F.size(F.array_except(x["found"], y["found"])) == 0)

    own = F.filter("all", lambda x: ~F.exists("all", lambda y: borrowed(x, y)))
    verified = together.select("id", F.inline(own))
    return verified.groupBy("id", "license").agg(F.max("contained").alias("contained"), F.min("at").alias("at")).withColumnRenamed("id", doc_id)
