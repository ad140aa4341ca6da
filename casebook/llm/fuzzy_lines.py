"""Lines that repeat exactly or nearly, within and across documents.

Lines are compared in a plain form: lower case, digits as zeros, punctuation as spaces.
Each distinct one gets a SimHash of 64 bits, the majority vote of its words, and eight more
blocks whose votes are weighted so steeply that three words decide each of them.  An edit
changes bits all over a plain SimHash, but only those steep blocks whose deciding words it
touches, so similar lines nearly always share a whole block.  Lines that do, and whose plain
hashes and deciding words are near, are verified by their edit similarity.  Connected lines form a group of which
the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from os.path import commonprefix

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.groups import connected_groups, square_tiles
from casebook.llm.storage import free_shuffles, stored

SIMILARITY = 0.8
# Differing bits of the plain hashes up to which lines are verified.  Similar lines of 5 to 50 words
# differ in 8 bits on average and in over 20 in less than 1% of cases; unrelated ones in about 32.
MAX_BITS = 20
BLOCKS, DECIDING = 8, 3
BLOCK_COLUMNS = [f"block{n}" for n in range(BLOCKS)]
# Deciding words that lines share at least, of 24.  Lines with half their words in common share 12 on
# average; unrelated ones that met through frequent words share little more than those.
LEAST_SHARED = 7
# Rows that one task compares at a time, by hashes and by letters, the most of one group among them,
# pairs of lines that it gathers first, and words that it hashes at a time.
TASK_ROWS = 200_000
TEXT_ROWS = 40_000
TILE_ROWS = 5_000
WAITING_PAIRS = 20_000
BLOCK_WORDS = 10_000
# Cells of edit tables that are filled at a time, and pairs of lines for which that pays.
BATCH_CELLS, LEAST_BATCH = 100_000, 12
# Groups of lines up to this size are searched together.
SMALL_GROUP = 30
# Words of either line that an edit may skip, fewest first.
_SKIPS = sorted(product(range(6), repeat=2), key=lambda skip: (sum(skip), abs(skip[0] - skip[1])))[1:]

_PLAIN = bytes(
    ord("0") if 48 <= b < 58 else b + 32 if 65 <= b < 91 else b if 97 <= b < 123 or b >= 128 or b == 10 else 32 for b in range(256))
_LETTERS = np.array([0 if b in b" \n" else xxhash.xxh3_64_intdigest(bytes([b])) for b in range(256)], np.uint64)
_DRAWS = [np.uint32(xxhash.xxh32_intdigest(b"%d" % n) | 1) for n in range(BLOCKS * DECIDING)]
# Odd factors; they repeat in longer words.
_PLACES = np.array([xxhash.xxh3_64_intdigest(b"%d" % place) | 1 for place in range(1024)], np.uint64)


def plain_lines(text: str | None) -> list[bytes]:
    """The lines of a text in plain form, in UTF-8; blank for lines without words."""
    return [b" ".join(line.split()) for line in (text or "").encode("utf-8", "replace").translate(_PLAIN).split(b"\n")]


def _word_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each word of a text, given where the words start: the sum of a number per letter
    and place, mixed.  Blanks count nothing."""
    hashes = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), BLOCK_WORDS):
        own = starts[at:at + BLOCK_WORDS]
        end = starts[at + BLOCK_WORDS] if at + BLOCK_WORDS < len(starts) else len(data)
        places = np.arange(own[0], end) - np.repeat(own, np.diff(own, append=end))
        hashes[at:at + BLOCK_WORDS] = np.add.reduceat(_LETTERS[data[own[0]:end]] * _PLACES[places & len(_PLACES) - 1], own - own[0])
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ hashes >> np.uint64(shift)) * np.uint64(factor)
    return hashes ^ hashes >> np.uint64(31)


def _words(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and length of all words of the lines, none of them blank, and where each line begins."""
    data = np.frombuffer(b"\n".join(lines), np.uint8)
    blanks = np.flatnonzero((data == 32) | (data == 10))
    starts = np.concatenate(([0], blanks + 1))
    first = np.flatnonzero(np.concatenate(([True], data[blanks] == 10)))
    return _word_hashes(data, starts), np.append(blanks, len(data)) - starts, first


def _hashes(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Plain SimHash and deciding words (a row of them) of each line, none of them blank.

    In the plain hash, words of up to three letters vote only where there are no others.  They
    are much the same in all long lines, and would make those look alike.
    """
    words, letters, first = _words(lines)
    long = letters > 3
    votes = long | ~np.repeat(np.logical_or.reduceat(long, first), np.diff(first, append=len(words)))
    lengths = np.add.reduceat(votes, first, dtype=np.int64)
    # Eight counters of a byte each are added at a time, for up to 255 words.
    parts = -(-lengths // 255)
    ends = np.cumsum(parts)
    within = np.arange(ends[-1]) - np.repeat(ends - parts, parts)
    bits = np.unpackbits(words[votes].view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
    sums = np.add.reduceat(bits, np.repeat(np.cumsum(lengths) - lengths, parts) + 255 * within).view(np.uint8)
    sums = np.add.reduceat(sums, ends - parts, 0, np.int64)
    return np.packbits(sums * 2 > lengths[:, None], axis=1, bitorder="little").view("<u8")[:, 0], _deciding_words(words, letters, first)


def _deciding_words(words: np.ndarray, letters: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The words that decide the blocks of each line.  ``first`` tells where its words begin.

    For each deciding place every word draws a number, the same in all lines, and the least one
    wins and stands for its word.  Longer words win more often: they are rarer, and an edit that
    keeps lines similar touches few letters.
    """
    words, handicap = (words >> np.uint64(32)).astype(np.uint32), (letters ** -1.5).astype(np.float32)
    return np.stack([np.minimum.reduceat((words * draw).astype(np.float32) * handicap, first).view(np.uint32) for draw in _DRAWS], 1)


def _steep_blocks(deciding: np.ndarray) -> np.ndarray:
    """The blocks of each line, each a hash of the words that decide it."""
    found = np.zeros((len(deciding), BLOCKS), np.uint64)
    for n in range(DECIDING):
        found = (found ^ deciding[:, n::DECIDING]) * np.uint64(0xBF58476D1CE4E5B9)
        found ^= found >> np.uint64(31)
    return found


def lines_of(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no`` (from 0), ``line`` (digest of the plain form), ``simhash`` and a column for each
    block of all lines with words."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at:at + 200]
                rows = [(i, n, line) for i, text in zip(part["doc_id"], part["text"]) for n, line in enumerate(plain_lines(text)) if line]
                if rows:
                    ids, numbers, lines = zip(*rows)
                    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(lines))
                    simhashes, deciding = _hashes(lines)
                    yield pd.DataFrame({"doc_id": ids, "line_no": np.array(numbers, np.int32), "line": digests.view(np.int64),
                                        "simhash": simhashes.view(np.int64), **dict(zip(BLOCK_COLUMNS, _steep_blocks(deciding).view(np.int64).T))})

    return (docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInPandas(split, ", ".join(["doc_id long, line_no int, line long, simhash long", *(f"{name} long" for name in BLOCK_COLUMNS)])))


def edit_distance(a: bytes, b: bytes, most: float = float("inf")) -> int:
    """Levenshtein distance; one column of the table at a time, held in the bits of a number.
    Ends early with a lower bound once that is above ``most``."""
    same = commonprefix((a, b))
    a, b = a[len(same):], b[len(same):]
    same = commonprefix((a[::-1], b[::-1]))
    a, b = a[:len(a) - len(same)], b[:len(b) - len(same)]
    if not a or not b:
        return len(a) or len(b)
    full, top = (1 << len(a)) - 1, 1 << (len(a) - 1)
    places: dict[int, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    up, down, distance = full, 0, len(a)
    for left, c in zip(range(len(b) - 1, -1, -1), b):
        same = places.get(c, 0)
        level = (((same & up) + up) ^ up) | same | down
        grows, shrinks = down | ~(level | up) & full, up & level
        distance += bool(grows & top) - bool(shrinks & top)
        if distance - left > most:
            return distance - left
        grows, shrinks = (grows << 1 | 1) & full, shrinks << 1 & full
        up, down = shrinks | ~(same | down | grows) & full, grows & (same | down)
    return distance


def similar(a: bytes, b: bytes, least: float = SIMILARITY) -> bool:
    longest = max(len(a), len(b))
    if min(len(a), len(b)) < least * longest - 1e-9:
        return False
    most = (1 - least) * longest + 1e-9
    return _few_words_differ(a, b, most) or edit_distance(a, b, most) <= most


def _few_words_differ(a: bytes, b: bytes, most: float) -> bool:
    """Whether a line becomes the other by at most ``most`` edits that replace, remove or add whole
    words.  That is quickly told, and true of most similar lines."""
    ours, theirs = a.split(b" "), b.split(b" ")
    if len(ours) == len(theirs) and sum(max(len(x), len(y)) for x, y in zip(ours, theirs) if x != y) <= most:
        return True
    # Neither line has this word, so both end together.
    ours.append(b"\n")
    theirs.append(b"\n")
    i = j = edits = 0
    while edits <= most:
        if ours[i] == theirs[j]:
            i, j = i + 1, j + 1
            if i == len(ours) or j == len(theirs):
                return True
            continue
        for skip, other in _SKIPS:
            if i + skip < len(ours) and j + other < len(theirs) and ours[i + skip] == theirs[j + other]:
                break
        else:
            skip, other = len(ours) - 1 - i, len(theirs) - 1 - j
        # Each word counts with the blank behind it.
        edits += max(sum(map(len, ours[i:i + skip])) + skip, sum(map(len, theirs[j:j + other])) + other) - (skip > 0 < other)
        i, j = i + skip, j + other
    return False


def _similar_pairs(ours: list[bytes], theirs: list[bytes]) -> np.ndarray:
    """Whether each line of ``ours`` is similar to the one at its place in ``theirs``."""
    sizes = np.array([[len(line) for line in ours], [len(line) for line in theirs]])
    longest = sizes.max(0)
    most = np.floor((1 - SIMILARITY) * longest + 1e-9).astype(int)
    found, order = np.zeros(len(ours), bool), np.argsort(longest, kind="stable")
    order = order[(np.ptp(sizes, 0) <= most)[order]]
    found[order] = [_few_words_differ(ours[n], theirs[n], most[n]) for n in order]
    order = order[~found[order]]
    while len(order):
        # Lines of about one length at a time, from the longest; fewer of them the longer they are.
        now = order[-(1 + BATCH_CELLS // (1 + most[order[-1]])):]
        now = now[longest[now] >= 0.8 * longest[now[-1]]]
        order = order[:-len(now)]
        a, b = [ours[n] for n in now], [theirs[n] for n in now]
        found[now] = _within(a, b, most[now]) if len(now) >= LEAST_BATCH else [edit_distance(*pair) <= pair[2] for pair in zip(a, b, most[now].tolist())]
    return found


def _within(ours: list[bytes], theirs: list[bytes], most: np.ndarray) -> np.ndarray:
    """Whether the edit distance of each pair of lines is at most its ``most``.

    Fills the tables of all pairs together, one diagonal (places whose sum is the same) at a time,
    and only as far from the middle as ``most`` edits can lead.
    """
    ours, theirs = zip(*((a, b) if len(a) >= len(b) else (b, a) for a, b in zip(ours, theirs)))
    rows, columns = np.array([len(a) for a in ours]), np.array([len(b) for b in theirs])
    height, width, pairs, found = int(rows.max()), int(columns.max()), np.arange(len(ours)), np.zeros(len(ours), bool)
    kind = np.uint16 if height < 60_000 else np.uint32
    far = kind(np.iinfo(kind).max - 1000)
    # Lines in plain form hold neither byte that fills them up.
    a = np.frombuffer(b"".join(b"\0" + line.ljust(height, b"\0") for line in ours), np.uint8).reshape(-1, height + 1).T.astype(kind, "C")
    b = np.frombuffer(b"".join(b"\1" + line.ljust(width, b"\1") for line in theirs), np.uint8).reshape(-1, width + 1).T[::-1].astype(kind, "C")
    below, above = int(((most - rows + columns) // 2).max()), int(((most + rows - columns) // 2).max())
    # Row i + 1 of a diagonal is for the first i letters of our line.
    before, last, now, spare = (np.full((height + 3, len(ours)), far, kind) for _ in range(4))
    last[1] = 0
    ends = set((rows + columns).tolist())
    for total in range(1, height + width + 1):
        low, high = max(0, total - width, (total - below + 1) // 2), min(height, total, (total + above) // 2)
        if low <= high:
            cells, kept, across = now[low + 1:high + 2], spare[low + 1:high + 2], before[low:high + 1]
            np.minimum(last[low:high + 1], last[low + 1:high + 2], out=cells)
            np.minimum(cells, across, out=cells)
            np.add(cells, 1, out=cells)
            # Equal letters cost nothing; others make this way longer than the ones above.
            np.bitwise_xor(a[low:high + 1], b[width - total + low:width - total + high + 1], out=kept)
            np.add(kept, across, out=kept)
            np.minimum(cells, kept, out=cells)
        now[low], now[high + 2] = far, far
        if total in ends:
            ending = np.flatnonzero(rows + columns == total)
            found[pairs[ending]] = now[rows[ending] + 1, ending] <= most[ending]
        before, last, now = last, now, before
        if total % 64 == 0:
            going = (rows + columns > total) & (np.minimum(last[low:high + 2].min(0), before[low:high + 2].min(0)) <= most)
            if not going.any():
                break
            if np.count_nonzero(going) < 0.8 * len(going):
                a, b, before, last, now, spare = (np.compress(going, table, 1) for table in (a, b, before, last, now, spare))
                rows, columns, most, pairs = rows[going], columns[going], most[going], pairs[going]
    return found


def _near_members(rows: pd.DataFrame) -> pd.DataFrame:
    """The home lines of a tile that share a block with a visitor whose plain hash is near."""
    rows = rows.sort_values("shared", kind="stable")
    shared, hashes, lines = rows["shared"].to_numpy(), rows["simhash"].to_numpy().view(np.uint64), rows["line"].to_numpy()
    is_home, is_visitor = rows["is_home"].to_numpy(bool), rows["is_visitor"].to_numpy(bool)
    starts = np.flatnonzero(np.concatenate(([True], shared[1:] != shared[:-1]))) if len(shared) else np.array([], int)
    ends, keep = np.append(starts[1:], len(shared)), np.zeros(len(shared), bool)
    # Small groups together, each line with the one next to it, then with the one after that.
    sizes = ends - starts
    small = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= SMALL_GROUP), sizes))
    for step in range(1, SMALL_GROUP):
        small = small[small + step < len(shared)]
        small = small[shared[small + step] == shared[small]]
        near = (np.bitwise_count(hashes[small] ^ hashes[small + step]) <= MAX_BITS) & (lines[small] != lines[small + step])
        one, other = small[near], small[near] + step
        keep[one[is_home[one] & is_visitor[other]]] = True
        keep[other[is_home[other] & is_visitor[one]]] = True
    several = sizes > SMALL_GROUP
    for start, end in zip(starts[several], ends[several]):
        homes, visitors = (start + np.flatnonzero(side[start:end]) for side in (is_home, is_visitor))
        for at in range(0, len(homes), 500):
            own = homes[at:at + 500]
            for to in range(0, len(visitors), TILE_ROWS):
                others = visitors[to:to + TILE_ROWS]
                near = np.bitwise_count(hashes[own, None] ^ hashes[others]) <= MAX_BITS
                keep[own] |= (near & (lines[own, None] != lines[others])).any(1)
    return rows[keep][["number", "shared", "line", "simhash"]]


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between similar lines of all the groups that one task compares.

    Lines that are connected already aren't compared again, nor are those that share an earlier
    block and meet in its group.
    """
    rows = rows.sort_values("shared", kind="stable")
    shared, number, lines, hashes, is_home, is_visitor = (
        rows[name].to_numpy() for name in ("shared", "number", "line", "simhash", "is_home", "is_visitor"))
    texts, deciding = rows["text"].to_list(), np.frombuffer(b"".join(rows["deciding"]), np.uint32).reshape(len(rows), -1)
    # Blocks that are not earlier ones differ in all rows.
    blocks = _steep_blocks(deciding)
    blocks = np.where(np.arange(BLOCKS) < number[:, None], blocks, np.arange(len(rows), dtype=np.uint64)[:, None])
    starts = np.flatnonzero(np.concatenate(([True], shared[1:] != shared[:-1])))
    sizes = np.diff(starts, append=len(rows))
    # Where all lines of a group share an earlier block, they are compared in its group.
    met = np.logical_and.reduceat(blocks == np.repeat(blocks[starts], sizes, 0), starts).any(1)
    homes = np.flatnonzero(np.repeat(~met, sizes))
    _, node = np.unique(lines, return_inverse=True)
    group, found, waiting, pending, step = np.arange(node.max() + 1), [], [], 0, 0

    def compare() -> None:
        i, j, alike = (np.concatenate(part) for part in zip(*waiting))
        waiting.clear()
        order = np.argsort(-alike, kind="stable")
        i, j = i[order], j[order]
        for turn in range(4):
            ours, theirs = group[node[i]], group[node[j]]
            apart = ours != theirs
            i, j, ours, theirs = i[apart], j[apart], ours[apart], theirs[apart]
            # At first only the most alike pair of each line: it may connect the others.
            now = np.unique(np.maximum(ours, theirs), return_index=True)[1] if turn < 3 else np.arange(len(i))
            if not len(now):
                return
            for n in now[_similar_pairs([texts[n] for n in i[now]], [texts[n] for n in j[now]])].tolist():
                found.append((lines[i[n]], lines[j[n]]))
                group[group == group[node[i[n]]]] = group[node[j[n]]]
            i, j = np.delete(i, now), np.delete(j, now)

    while len(homes):
        step += 1
        homes = homes[homes + step < len(rows)]
        homes = homes[shared[homes + step] == shared[homes]]
        i, j = homes, homes + step
        near = (np.bitwise_count((hashes[i] ^ hashes[j]).view(np.uint64)) <= MAX_BITS) & (group[node[i]] != group[node[j]])
        near &= is_home[i] & is_visitor[j] | is_home[j] & is_visitor[i]
        i, j = i[near], j[near]
        alike = (deciding[i] == deciding[j]).sum(1)
        near = (alike >= LEAST_SHARED) & ~(blocks[i] == blocks[j]).any(1)
        if near.any():
            waiting.append((i[near], j[near], alike[near]))
            pending += np.count_nonzero(near)
        if pending and (pending >= WAITING_PAIRS or not len(homes)):
            compare()
            pending = 0
    return pd.DataFrame(np.array(found, np.int64).reshape(-1, 2), columns=["a", "b"])


def repeated_lines(docs: DataFrame) -> DataFrame:
    """All lines of ``docs`` (``doc_id``, ``text``) that repeat an earlier one, exactly or nearly.

    Returns ``doc_id, line_no`` and ``first_doc_id, first_line_no``, the occurrence that stays: the
    first by ``doc_id`` and line.  Lines without words, NULL texts and rows without an id have
    none.
    """
    free_shuffles(docs.sparkSession)
    lines = stored(lines_of(docs), "lines")
    distinct = stored(lines.groupBy("line").agg(F.min(F.struct("doc_id", "line_no", "simhash", *BLOCK_COLUMNS)).alias("least"), F.count("*").alias("times"))
                      .select("line", F.struct("least.doc_id", "least.line_no").alias("first"), "least.simhash", "times",
                              *(f"least.{name}" for name in BLOCK_COLUMNS)),
                      "distinct-lines")
    free_shuffles(docs.sparkSession)
    tasks = max(1, BLOCKS * distinct.count() // TASK_ROWS)
    dealt = (distinct.select("line", "simhash", F.posexplode(F.array(*BLOCK_COLUMNS)).alias("number", "block"))
             .select("line", "simhash", "number", F.xxhash64("number", "block").alias("shared"), F.lit(True).alias("home"))
             .withColumn("task", F.expr(f"pmod(shared, {tasks})")))
    # One number for task and tile: Spark sorts by that much faster than by two.
    near = stored(square_tiles(dealt, "task", "line", 2 * TASK_ROWS).withColumn("task", F.expr(f"tile * {tasks} + task"))
                  .drop("tile", "home").groupBy("task")
                  .applyInPandas(_near_members, "number int, shared long, line long, simhash long").distinct(), "near-lines")
    free_shuffles(docs.sparkSession)

    wanted = (distinct.join(near.select("line").distinct(), "line").groupBy(F.col("first.doc_id").alias("doc_id"))
              .agg(F.collect_set("line").alias("lines")))

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {}
            for text, lines in zip(batch["text"], batch["lines"]):
                own = {int(np.uint64(xxhash.xxh3_64_intdigest(line)).view(np.int64)): line for line in plain_lines(text) if line}
                found |= {line: own[line] for line in lines if line in own}
            deciding = _deciding_words(*_words(list(found.values()))) if found else []
            yield pd.DataFrame({"line": np.array(list(found), np.int64), "text": list(found.values()), "deciding": [row.tobytes() for row in deciding]})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(wanted, "doc_id").select("text", "lines")
    texts = stored(texts.mapInPandas(pick, "line long, text binary, deciding binary").dropDuplicates(["line"]), "line-texts")
    free_shuffles(docs.sparkSession)
    compared = square_tiles(near.join(texts, "line").withColumn("home", F.lit(True)), "shared", "line", TILE_ROWS)
    tasks = 1 + near.count() // TEXT_ROWS  # many small groups a task, or one tile of a large group
    compared = compared.withColumn("task", F.expr(f"tile * {tasks} + pmod(shared, {tasks})")).drop("tile", "home")
    groups = connected_groups(compared.groupBy("task").applyInPandas(_links, "a long, b long"))
    free_shuffles(docs.sparkSession)

    # A line that occurs once and is like no other repeats nothing.
    member = (distinct.join(groups.withColumnRenamed("node", "line"), "line", "left").where("times > 1 OR root IS NOT NULL")
              .select("line", "first", F.coalesce("root", "line").alias("root")))
    kept = member.groupBy("root").agg(F.min("first").alias("kept"))
    kept = member.join(kept, "root").select("line", "kept")
    return (lines.join(kept, "line").where("doc_id <> kept.doc_id OR line_no <> kept.line_no")
            .select("doc_id", "line_no", F.col("kept.doc_id").alias("first_doc_id"), F.col("kept.line_no").alias("first_line_no")))


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the documents that repeat an earlier line, exactly or nearly."""
    return repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
