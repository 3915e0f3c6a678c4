"""Search for license notices in texts by patience alignment."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping
from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspark.llm.common import text_of
from roadspark.session import read_table

# Names that a statement calls a license by. Those without a version stand for
# statements that give none.
NAMES = {
    "0BSD": ["the Zero-Clause BSD License", "the BSD Zero Clause License"],
    "AFL-3.0": ["the Academic Free License, version 3.0"],
    "AGPL": ["the GNU Affero General Public License", "the AGPL"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the AGPLv3"],
    "Apache": ["the Apache License"],
    "Apache-1.1": ["the Apache License, Version 1.1"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "Artistic": ["the Artistic License"],
    "Artistic-2.0": ["the Artistic License, version 2.0"],
    "BSD": ["the BSD License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "BlueOak-1.0.0": ["the Blue Oak Model License 1.0.0"],
    "CC0-1.0": ["CC0 1.0", "the CC0 1.0 Universal License"],
    "CDDL-1.0": ["the Common Development and Distribution License, version 1.0"],
    "EPL": ["the Eclipse Public License"],
    "EPL-1.0": ["the Eclipse Public License, version 1.0"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0"],
    "EUPL-1.2": ["the European Union Public License, version 1.2"],
    "GFDL": ["the GNU Free Documentation License"],
    "GFDL-1.2": ["the GNU Free Documentation License, version 1.2"],
    "GFDL-1.3": ["the GNU Free Documentation License, version 1.3"],
    "GPL": ["the GNU General Public License", "the GPL"],
    "GPL-1.0": ["the GNU General Public License, version 1"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "ISC": ["the ISC License"],
    "LGPL": ["the GNU Lesser General Public License", "the LGPL"],
    "LGPL-2.0": ["the GNU Library General Public License, version 2"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "the LGPLv2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the LGPLv3"],
    "MIT": ["the MIT License"],
    "MIT-0": ["the MIT No Attribution License", "the MIT-0 License"],
    "MPL": ["the Mozilla Public License"],
    "MPL-1.1": ["the Mozilla Public License, version 1.1"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License, v. 2.0"],
    "MS-PL": ["the Microsoft Public License"],
    "ODbL-1.0": ["the Open Database License, version 1.0"],
    "OFL-1.1": ["the SIL Open Font License, Version 1.1"],
    "PSF-2.0": ["the Python Software Foundation License, version 2"],
    "Unlicense": ["the Unlicense"],
    "WTFPL": ["the WTFPL"],
    "Zlib": ["the zlib License"],
}
for _short, _long in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    NAMES[f"CC-{_short}"] = [f"CC {_short}", f"a Creative Commons {_long} License"]
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_short}-{_version}"] = [
            f"CC {_short} {_version}", f"a Creative Commons {_long} {_version} {'International' if _version == '4.0' else 'Unported'} License"
        ]
STATEMENTS = ["Licensed under {}.", "Released under {}.", "This work is licensed under {}."]
# Words of a name that don't tell it from others.
COMMON = {b"the", b"a", b"and", b"license", b"version", b"v", b"international", b"unported"}
EDGES = b".,;:!?\"'()[]{}<>*#/"


def plain_words(text: bytes) -> list[bytes]:
    """Words in lower case without punctuation at their ends, one for each word of the text."""
    return [w.strip(EDGES) for w in text.lower().split()]


def aligned(text: list[bytes], template: list[bytes]) -> list[tuple[int, int]]:
    """Matching positions of ``text`` and ``template`` by patience alignment.

    Equal words at both ends are matched first. Words that stand exactly once
    in each are anchors; of these the longest run that ascends in both is
    kept, and the gaps between anchors are aligned the same way.
    """
    matches = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            matches.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            matches.append((b, d))
        in_text, in_template = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(template[c:d], c) if in_template[w] == 1}
        shared = [(i, place[w]) for i, w in enumerate(text[a:b], a) if w in place and in_text[w] == 1]
        anchors = ascending(shared)
        if anchors:
            matches.extend(anchors)
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps.extend((i + 1, j, k + 1, m) for (i, k), (j, m) in zip(edges, edges[1:]))
    return sorted(matches)


def ascending(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of ``pairs`` whose second numbers ascend."""
    ends: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for i, (_, value) in enumerate(pairs):
        at = bisect_left(ends, value)
        before.append(last[at - 1] if at else -1)
        ends[at:at + 1] = [value]
        last[at:at + 1] = [i]
    found, i = [], last[-1] if last else -1
    while i >= 0:
        found.append(pairs[i])
        i = before[i]
    return found[::-1]


def standard_texts() -> dict[str, list[str]]:
    """The whole texts of common licenses, and the notices that files carry.

    Of a notice the first sentence is often used alone, so it counts as well.
    """
    texts: dict[str, list[str]] = {}
    for kind in ("whole", "notice"):
        for file in sorted((files("roadspark.llm") / "license_texts" / kind).iterdir(), key=lambda f: f.name):
            text = file.read_text(encoding="utf-8")
            found = texts.setdefault(file.name.removesuffix(".txt"), [])
            found.append(text)
            if kind == "notice":
                found.append(re.split(r"(?<=\.)\s+(?=[A-Z])", text)[0])
    return texts


class Notice(NamedTuple):
    """``telling``: words that every match holds, as they tell the license from others."""

    license: str
    words: list[bytes]
    counts: Counter[bytes]
    telling: set[bytes]
    least: int


def prepared(names: Mapping[str, list[str]], texts: Mapping[str, list[str]], coverage: float) -> list[Notice]:
    """Statements with each name of a license, and its texts."""
    ready = []
    for license in sorted({*names, *texts}):
        called = [set(plain_words(name.encode())) - COMMON for name in names.get(license, [])]
        stated = [(f"SPDX-License-Identifier: {license}", {license.lower().encode()})]
        stated += [(s.format(name), telling) for name, telling in zip(names.get(license, []), called) for s in STATEMENTS]
        for text, telling in stated + [(text, called[0] if called else set()) for text in texts.get(license, [])]:
            words = plain_words(text.encode())
            ready.append(Notice(license, words, Counter(words), telling & set(words), math.ceil(len(words) * coverage - 1e-9)))
    return ready


class Notices:
    """Notices by a telling word, so that a text is compared only with those it can hold."""

    def __init__(self, notices: list[Notice]):
        self.by_word: dict[bytes, list[Notice]] = {}
        self.others = [n for n in notices if not n.telling]
        for notice in notices:
            if notice.telling:
                self.by_word.setdefault(max(notice.telling, key=lambda w: (len(w), w)), []).append(notice)

    def likely(self, words: set[bytes]) -> list[Notice]:
        """Notices whose telling words all stand in the text, and of whose words enough do."""
        named = [n for w in self.by_word.keys() & words for n in self.by_word[w] if n.telling <= words]
        return [
            n for n in named + self.others
            if len(n.counts.keys() & words) >= len(n.counts) - (len(n.words) - n.least)
        ]


def windows(words: list[bytes], notice: Notice) -> Iterator[tuple[int, list[bytes]]]:
    """Parts of a text with enough words of a notice, and their starts.

    Parts overlap so far that one of them holds any match whole, with up to a
    quarter more words than the notice has.
    """
    size = len(notice.words)
    step = max(1, size // 4)
    length = size + 2 + size // 4 + step
    places = [i for i, w in enumerate(words) if w in notice.counts]
    rare = [i for i in places if words[i] in notice.telling] or places
    starts = {k * step for i in rare for k in range(max(0, (i - length) // step + 1), i // step + 1)}
    for start in sorted(starts):
        part = words[start : start + length]
        if bisect_left(places, start + length) - bisect_left(places, start) >= notice.least:
            if (Counter(part) & notice.counts).total() >= notice.least:
                yield start, part


def notices_in(text: bytes, notices: Notices) -> list[dict]:
    """Notices found in a text, best first where they overlap, in order of place.

    The best has the most matching words after those it lacks are taken off,
    so a license is not taken for a longer one that contains it.
    """
    words, found = plain_words(text), set()
    for notice in notices.likely(set(words)):
        size = len(notice.words)
        for start, part in windows(words, notice):
            pairs = aligned(part, notice.words)
            if len(pairs) >= notice.least and notice.telling <= {notice.words[i] for _, i in pairs}:
                first, last = start + pairs[0][0], start + pairs[-1][0]
                found.add((size - 2 * len(pairs), last - first, first, notice.license, len(pairs) / size))
    kept: list[dict] = []
    for _, more, first, name, share in sorted(found):
        if all(first + more < k["start"] or first >= k["start"] + k["length"] for k in kept):
            kept.append({"license": name, "start": first, "length": more + 1, "coverage": share})
    return sorted(kept, key=lambda k: k["start"])


def license_scan(
    docs: DataFrame,
    names: Mapping[str, list[str]] = NAMES,
    texts: Mapping[str, list[str]] | None = None,
    coverage: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find license notices in whole texts.

    ``names`` has the names of each license, which are looked for in
    statements, and ``texts`` its whole texts and notices (default:
    ``standard_texts``). One counts as found where an alignment covers at
    least ``coverage`` of its words, among them the name and version if it has
    them. Of overlapping finds the one that fits best stays.

    Returns one row per input row: the id and ``licenses``, an array of
    ``license``, ``start`` and ``length`` (in words) and ``coverage``. It is
    empty for texts without a notice, null and empty ones included. Repeated
    rows are scanned each. An empty table gives an empty result. Other columns
    are ignored.
    """
    texts = standard_texts() if texts is None else texts
    kind = docs.schema[id_col].dataType.simpleString()
    found = pa.list_(pa.struct([
        ("license", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("coverage", pa.float64())
    ]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = Notices(prepared(names, texts, coverage))
        for batch in batches:
            licenses = [notices_in(t.as_py(), ready) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(licenses, found)], names=["id", "licenses"])

    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).cast("binary").alias("text"))
    schema = f"id {kind}, licenses array<struct<license:string,start:bigint,length:bigint,coverage:double>>"
    return rows.mapInArrow(scanned, schema).select(F.col("id").alias(id_col), "licenses")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document."""
    return license_scan(read_table(spark, data_dir, "documents"))
