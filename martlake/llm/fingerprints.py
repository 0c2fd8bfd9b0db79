"""Fingerprints that tell how much two texts share without comparing the texts.

A text is cut into pieces, at most ``PIECE_WORDS`` words of one paragraph
each. The digests of its pieces go into an invertible Bloom lookup sketch: a
few rows of cells, where each digest is XORed into one cell of every row.
XORing the sketches of two texts cancels what they share. Cells that are left
with a single digest give it away; taking that digest out of its other cells
uncovers more, until the digests in which the texts differ are all known.
When a sketch is too small for the difference, the texts get larger ones.

The cells of a sketch are columns, filled and peeled by grouped aggregates.
All of a text's rows stay in the partition that the text is in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.numbering import number_within
from martlake.session import stored

PIECE_WORDS = 16
_PIECE = rf"\S+(?:[^\S\n]+\S+){{0,{PIECE_WORDS - 1}}}"
#: A sketch has ``ROWS`` rows of ``WIDTH`` cells; ``_WIDTH_BITS`` bits of a digest choose its cell in each row.
ROWS = 4
_WIDTH_BITS = 3
WIDTH = 1 << _WIDTH_BITS
CELLS = [f"_cell{i}" for i in range(ROWS * WIDTH)]
#: Digests for each part of a larger sketch at the first retry; every further one halves it.
PART_LOAD = 6
#: Rounds of peeling. What takes more counts as a failure.
ROUNDS = 5
_DIGEST_BITS = 36


# The expressions over cells are SQL text: there are many, and Spark parses text much faster than it builds columns.


def _sealed(digest: str) -> str:
    """A digest of 36 bits with 28 check bits above it; a mixture of digests fails the check."""
    low = f"({digest} & {(1 << _DIGEST_BITS) - 1}L)"
    return f"({low} | shiftleft(xxhash64({low}), {_DIGEST_BITS}))"


def digests(text: Column) -> Column:
    """The distinct sealed digests of a text's pieces; none for a text without words."""
    pieces = F.regexp_extract_all(text, F.lit(_PIECE), F.lit(0))
    low = F.transform(pieces, lambda p: F.xxhash64(p).bitwiseAND(F.lit((1 << _DIGEST_BITS) - 1)))
    return F.array_distinct(F.transform(low, lambda d: d.bitwiseOR(F.shiftleft(F.xxhash64(d), _DIGEST_BITS))))


def _belongs(digest: str, cell: int) -> str:
    row, place = divmod(cell, WIDTH)
    return f"(shiftright({digest}, {row * _WIDTH_BITS}) & {WIDTH - 1}L) = {place}L"


def _filled(digest: str, cell: int) -> str:
    """An aggregate that XORs each digest into the cell if it belongs there."""
    return f"coalesce(bit_xor(CASE WHEN {_belongs(digest, cell)} THEN {digest} END), 0L)"


def sketches(rows: DataFrame, group: list[str], digest: str) -> DataFrame:
    """One sketch, in the columns ``CELLS``, for the digests of each group."""
    return rows.groupBy(*group).agg(*[F.expr(f"{_filled(digest, i)} AS {name}") for i, name in enumerate(CELLS)])


def peeled(parts: DataFrame, group: list[str]) -> DataFrame:
    """``group`` and ``_found``, the number of digests in each sketch; NULL where they can't all be told apart."""
    single = ", ".join(
        f"CASE WHEN {c} != 0L AND {_belongs(c, i)} AND {_sealed(c)} = {c} THEN {c} END" for i, c in enumerate(CELLS)
    )
    state = parts.selectExpr("*", "0L AS _found")
    for _ in range(ROUNDS):
        taken = state.selectExpr("*", f"explode_outer(array_distinct(array_compact(array({single})))) AS _digest")
        state = taken.groupBy(*group).agg(
            F.expr("first(_found) + count(_digest) AS _found"),
            *[F.expr(f"first({c}) ^ {_filled('_digest', i)} AS {c}") for i, c in enumerate(CELLS)],
        )
    return state.selectExpr(*group, f"CASE WHEN ({' | '.join(CELLS)}) = 0L THEN _found END AS _found")


def differences(pairs: DataFrame) -> DataFrame:
    """``_id`` and ``_differing``, the number of digests that only one side of each pair has.

    ``pairs`` has a unique ``_id`` and the arrays ``_left`` and ``_right``.
    The first sketch has the size of a fingerprint. Pairs that differ by more
    are tried again with sketches in proportion to their texts, then with
    twice as many parts each time, until none is left.
    """
    waiting, done, load = pairs, None, None
    while True:
        total = F.size("_left") + F.size("_right")
        parts = F.lit(1) if load is None else F.ceil(total / load).cast("int")
        salt = F.lit(0 if load is None else int(1e6 / load))
        # The first sketches are smaller than the digests, so they are what is shuffled; larger ones are not.
        rows = (
            (waiting if load is None else waiting.repartition("_id"))
            .select("_id", parts.alias("_parts"), F.explode(F.concat("_left", "_right")).alias("_digest"))
            .select("_id", F.pmod(F.xxhash64("_digest", salt), "_parts").alias("_part"), "_digest")
        )
        found = peeled(sketches(rows, ["_id", "_part"], "_digest"), ["_id", "_part"])
        each = found.groupBy("_id").agg(
            F.when(F.count("_found") == F.count(F.lit(1)), F.sum("_found")).alias("_differing")
        )
        each = stored(each, "differences")
        solved = each.filter("_differing is not null")
        done = solved if done is None else done.unionByName(solved)
        failed = each.filter("_differing is null").select("_id")
        if failed.isEmpty():
            return done
        waiting = waiting.join(failed, "_id", "left_semi")
        load = PART_LOAD if load is None else load / 2


def _likeness(left: str, right: str, differing: str) -> Column:
    """The share of all pieces that both texts have, from their numbers of pieces. Two texts without words are alike."""
    total = F.col(left) + F.col(right)
    apart = F.coalesce(F.col(differing), F.lit(0))
    return F.when(total == 0, F.lit(1.0)).otherwise((total - apart) / (total + apart))


def _printed_cells(texts: DataFrame, digest_array: str, name: str) -> DataFrame:
    """The cells of each text's fingerprint in hexadecimal."""
    rows = texts.select("_id", F.explode_outer(digest_array).alias("_digest"))
    cells = [F.lpad(F.hex(c), 16, "0") for c in CELLS]
    return sketches(rows, ["_id"], "_digest").select("_id", F.concat(*cells).alias(name))


def _printed(size: str, cells: str) -> Column:
    """A fingerprint as text: the number of pieces, then the cells."""
    return F.concat(F.col(size).cast("string"), F.lit("-"), F.col(cells))


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited version of it, and how alike they are.

    The edit replaces the last half of a text (rounded down, in code points)
    by the first as many code points of the next text in order of ``key``;
    after the last comes the first. Returns ``key``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``, the likeness to the edited and to the
    next text. NULL texts count as empty. Keys should be unique: a row is
    compared with every row of the next key. An empty table gives an empty one.
    """
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    lengths = rows.groupBy("_key").agg(F.max(F.length("_text")).alias("_chars")).withColumn("_all", F.lit(0))
    placed = number_within(lengths, "_all", ["_key"], "_position", "text-order")
    total = F.lit(max(placed.count(), 1))
    following = placed.select(
        F.pmod(F.col("_position") - 1, total).alias("_position"), F.col("_key").alias("_next")
    )
    pairs = placed.join(following, "_position").select(
        F.col("_key").alias("_before"), "_next", F.floor(F.col("_chars") / 2).cast("int").alias("_half")
    )
    replacements = (
        rows.join(pairs, F.col("_key").eqNullSafe(F.col("_next")))
        .select("_before", F.substring("_text", F.lit(1), F.col("_half")).alias("_new"), digests(F.col("_text")).alias("_c"))
    )
    kept = F.length("_text") - F.floor(F.length("_text") / 2).cast("int")
    edited = (
        rows.join(replacements, F.col("_key").eqNullSafe(F.col("_before")))
        .select("*", F.concat(F.substring("_text", F.lit(1), kept), F.col("_new")).alias("_edited"))
        .select(
            "_key",
            F.monotonically_increasing_id().alias("_id"),
            F.length("_text").cast("long").alias("n_chars"),
            F.sha2(F.col("_edited").cast("binary"), 256).alias("edited_sha256"),
            digests(F.col("_text")).alias("_a"),
            digests(F.col("_edited")).alias("_b"),
            "_c",
        )
    )
    texts = stored(edited, "text-digests")
    # Ids 2n and 2n + 1 stand for the comparisons of text n with its edit and with the next text.
    edits = texts.selectExpr("2 * _id AS _id", "_a AS _left", "_b AS _right")
    both = edits.unionByName(texts.selectExpr("2 * _id + 1 AS _id", "_a AS _left", "_c AS _right"))
    found = differences(both).selectExpr("shiftright(_id, 1) AS _id", "_id % 2 AS _which", "_differing")
    apart = found.groupBy("_id").agg(
        F.expr("max(CASE WHEN _which = 0 THEN _differing END) AS _edited"),
        F.expr("max(CASE WHEN _which = 1 THEN _differing END) AS _next"),
    )
    sizes = [F.size(digest_array).alias(f"_size{digest_array}") for digest_array in ("_a", "_b", "_c")]
    return (
        texts.select("_id", "_key", "n_chars", "edited_sha256", *sizes)
        .join(_printed_cells(texts, "_a", "_cells_a"), "_id")
        .join(_printed_cells(texts, "_b", "_cells_b"), "_id")
        .join(apart, "_id", "left")
        .select(
            F.col("_key").alias(key),
            "n_chars",
            "edited_sha256",
            _printed("_size_a", "_cells_a").alias("fingerprint"),
            _printed("_size_b", "_cells_b").alias("edited_fingerprint"),
            _likeness("_size_a", "_size_b", "_edited").alias("near_edited"),
            _likeness("_size_a", "_size_c", "_next").alias("near_next"),
        )
    )
