"""Each corpus operator against a plain version of its work, and on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os
import re
import textwrap
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from martlake.llm import (
    decontamination,
    fingerprints,
    language_model,
    languages,
    licenses,
    near_duplicates,
    packing,
    quality,
    sequences,
    sharding,
    warc,
)
from martlake.llm.jobs import token_ranks

WORDS = "river stone cloud lamp paper green walks over under between seven quiet doors open slowly while birds sing".split()


def sentence(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


ODD_TEXTS = [None, "", " \n\t ", "one", sentence(1, 60), sentence(1, 60), "é " * 30, "x" * 20_000, sentence(2, 3000), "!?\n\n--"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, with a repeated row's text and columns named like the operators' own."""
    rows = [(i, t, None if i % 2 else "en", i) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, length long").withColumn("_key", F.lit(5))


@pytest.fixture(scope="module")
def ranks():
    return token_ranks()


def by_id(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def test_licenses(spark, odd):
    mit = next(t for t in licenses.LICENSE_TEXTS["MIT"] if t.startswith("Permission"))
    rows = [
        (1, "Copyright (c) 2020 Somebody\n\n" + mit.upper().replace("SUBLICENSE", "SUBLICENCE").replace(",", " ,")),
        (2, "A story.\nReleased under the MIT Licence!\nReleased under the MIT License."),
        (3, mit + " And more."),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = licenses.known_digests(spark)
    assert by_id(licenses.scan_licenses(docs, known), "license", "notices") == {
        1: ("MIT", []),
        2: (None, ["MIT"]),
        3: (None, []),
    }
    assert all(v == (None, []) for v in by_id(licenses.scan_licenses(odd, known), "license", "notices").values())
    assert licenses.scan_licenses(odd.limit(0), known).count() == 0


def test_complete_license_files(spark):
    folder = os.path.join(os.path.dirname(licenses.__file__), "full_licenses")
    files = {f[:-4]: open(os.path.join(folder, f), encoding="utf-8").read() for f in sorted(os.listdir(folder))}
    owner = "Copyright (c) 2021 Somebody\nAll rights reserved.\n\n"  # made up
    texts = [(name, text) for name, text in files.items()]
    for name in ("Apache-2.0", "BSD-3-Clause", "GPL-3.0-only", "MPL-2.0"):
        title, start, rest = files[name].partition("Everyone is" if "GPL" in name else "\n\n")
        rest = rest.partition("How to Apply These Terms")[0]
        texts.append((name, title + start + "\n\n".join(textwrap.fill(p, 61) for p in rest.split("\n\n"))))
    for name, title in [("MIT", "MIT License"), ("ISC", "ISC License"), ("Zlib", "zlib License")]:
        texts.append((name, f"{title}\n\n{owner}{licenses.LICENSE_TEXTS[name][-1].split(chr(10) * 2, 1)[1]}"))
    bsd = files["BSD-3-Clause"].split("\n", 1)[1].replace("the copyright holder nor", "Somebody Ltd. nor")
    texts.append(("BSD-3-Clause", f"BSD 3-Clause License\n\n{owner}{bsd}"))
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    found = by_id(licenses.scan_licenses(docs, licenses.known_digests(spark)), "license")
    assert found == {i: name for i, (name, _) in enumerate(texts)}


def test_packing_matches_the_tokenizer_and_fills_sequences(odd, ranks):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(odd, ranks, 64).collect()
    filled: dict[int, list[tuple[int, int]]] = {}
    for number, text in enumerate(ODD_TEXTS):
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in rows if r.doc_id == number), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert sum(r.length for r in own) == len(ids)
        assert all(r.length == 64 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
    for r in rows:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack_documents(odd.limit(0), ranks, 64).count() == 0


def test_token_ids_of_very_long_white_space(ranks):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer = packing.encoding(ranks)
    run = " \n\t\u00a0\u3000" * 400
    texts = [
        " " * 2_000_000,
        "a" + "\n" * 2_000_000 + "b",
        f"It's{run}one{run} two{run}\n3{run}!{run}",
        f"a{run}{packing.END_OF_TEXT}{run}b{packing.END_OF_TEXT}",
        "\x1c" * 3000 + " x",
    ]
    for text in texts:
        found = np.frombuffer(packing.token_ids(text, tokenizer), "<u4")
        assert found.tolist() == reference.encode(text, add_special_tokens=False).ids


def test_packing_plan_pairs_large_pieces():
    # Each sequence of 10 holds at most two pieces above a third of it.
    placed = packing.plan({6: 2, 4: 3, 3: 1, 1: 2}, 10)
    assert max(sequence + -(-(last - first + 1) // each) for _, first, last, each, sequence, _ in placed) == 3


def test_languages(spark, odd):
    en, xx = "the river and the stone are quiet", "zhu qong wix qal xoz jurr"
    rows = [(i, en if i % 2 else xx, "en" if i % 2 else "xx") for i in range(20)]
    model = languages.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "text", "lang", "doc_id")
    mixed = spark.createDataFrame([(1, f"{en} {en} {en} {xx} {xx}")], "doc_id long, text string")
    found = mixed.select(languages.language_of(F.col("text"), model).alias("f")).select("f.*").first()
    assert found.lang == "en" and [s.lang for s in found.spans] == ["en", "xx"] and found.spans[1].first_word == 21
    # Each span is read in its own language, so both languages fit; text in neither fits worse.
    other = spark.createDataFrame([("бвгд ежзи",), ("oooo uuuu",), ("1 2",)], "text string")
    fits = [r[0] for r in other.select(languages.language_of(F.col("text"), model)["fit"]).collect()]
    assert max(fits[:2]) < found.fit < 0 and fits[2] is None
    labels = by_id(odd.select("doc_id", languages.language_of(F.col("text"), model)["lang"].alias("l")), "l")
    assert [i for i, name in labels.items() if name == "und"] == [0, 1, 2, 9]
    nothing = languages.learn_languages(odd.limit(0), "text", "lang", "doc_id")
    assert odd.select(languages.language_of(F.col("text"), nothing)["lang"].alias("l")).distinct().collect()[0].l == "und"


def test_labelling_takes_little_memory_beside_the_texts():
    texts = [sentence(i, 1 + i % 700) for i in range(2000)]
    rng = np.random.default_rng(5)
    trigrams = np.log(rng.random((4, languages.TRIGRAM_BUCKETS))).astype(np.float32)
    model = languages.LanguageModel(("a", "b", "c", "d"), trigrams, np.ones((256, 4), bool))
    tracemalloc.start()
    found = languages.label_spans(texts, model, 1000.0)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 12 * sum(map(len, texts))
    assert found[::99] == [languages.label_spans([t], model, 1000.0)[0] for t in texts[::99]]


def test_best_path_is_the_best_of_all_paths():
    from itertools import product

    scores = np.random.default_rng(3).normal(size=(11, 3))
    lengths = [5, 0, 6]
    found = sequences.best_path(scores, np.array(lengths), 0.7)
    start = 0
    for n in lengths:
        def value(path, start=start):
            return sum(scores[start + i, p] for i, p in enumerate(path)) - 0.7 * sum(a != b for a, b in zip(path, path[1:]))

        best = max(product(range(3), repeat=n), key=value)
        assert value(tuple(found[start : start + n])) == pytest.approx(value(best))
        start += n


@pytest.mark.parametrize("tile", [near_duplicates.TILE_ROWS, 4])
def test_near_duplicates_match_brute_force(spark, odd, monkeypatch, tile):
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", tile)
    texts = {i: t for i, t in enumerate(ODD_TEXTS)}
    base = sentence(9, 120).split()
    for i in range(30):
        texts[100 + i] = " ".join(base[: i % 6] + ["new", str(i)] + base[i % 6 :])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("n", F.lit(1))

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                linked = sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
                if linked and least[b] < least[a]:
                    least[a], changed = least[b], True
    found = by_id(near_duplicates.near_duplicate_groups(docs, 3, 85, 5), "n_shingles", "component_id")
    assert found == {i: (len(sets[i]), least[i]) for i in sets}
    assert near_duplicates.near_duplicate_groups(odd.limit(0), 3, 85, 5).count() == 0


def test_quality(spark, odd):
    rows = [(i, sentence(i, 40) if i % 2 else "$$$ ".join(sentence(i, 40).split()), i % 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.learn_quality(docs.filter("doc_id < 40").drop("quality"), docs.drop("text"))
    scored = docs.filter("doc_id >= 40").select("quality", quality.quality_of(F.col("text"), model).alias("s")).collect()
    assert all((r.s >= 0.5) == (r.quality == 1) for r in scored)
    assert all(0 <= r.s <= 1 for r in odd.select(quality.quality_of(F.col("text"), model).alias("s")).collect())
    unlearned = quality.learn_quality(docs.limit(0), docs)
    assert odd.select(quality.quality_of(F.col("text"), unlearned).alias("s")).first().s == pytest.approx(0.5)


def test_shards_give_rows_only_to_a_new_one(spark, odd):
    ids = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text"))
    rows = sharding.place_rows(ids, sharding.even_tree(24), sharding.even_tree(25)).collect()
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {24}
    for shard in range(24):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own))) and 60 < len(own) < 200
    placed = by_id(sharding.place_rows(odd, sharding.even_tree(3), sharding.even_tree(4)), "size", "text_crc32")
    assert placed == {i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in enumerate(ODD_TEXTS)}


@pytest.mark.parametrize("block_bytes", [1 << 20, 1])
def test_benchmark_overlaps(spark, odd, block_bytes):
    items = spark.createDataFrame([("a", sentence(1, 60)), ("b", "Quiet-Doors!"), ("c", None), (None, "one")], "item_id string, text string")
    blocks = decontamination.item_blocks(items, 10, block_bytes=block_bytes)
    docs = odd.unionByName(odd.limit(1).select(F.lit(50).cast("long").alias("doc_id"), F.lit("so quiet doors, 1 quiet").alias("text"), "lang", "length", "_key"))
    found = by_id(docs.select("doc_id", decontamination.find_overlaps(F.col("text"), blocks).alias("f")).select("doc_id", "f.*"), "n_words", "spans", "items")
    assert found[50] == (5, [(1, 3)], ["b"])
    assert found[4][1:] == ([(0, 60)], ["a", "b"] if "quiet doors" in sentence(1, 60) else ["a"])
    assert found[0] == found[1] == (0, [], []) and found[3] == (1, [], [])


def test_web_archives_give_pages_back(spark):
    page = "<html>" + sentence(4, 50) + "\r\n\r\né</html>"
    rows = [(3, "http://a/\nx", page), (7, None, page), (5, "http://b/", None), (6, "http://c/", ""), (9, "u", "short"), (10, "u", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.read_records(spark, warc.write_archives(pages, 200)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items() if r.record_type == "revisit"} == {7: ("revisit", 3)}
    for number, _, html in rows:
        data = (html or "").encode()
        assert found[number].payload_bytes == len(data)
        assert found[number].payload_digest == hashlib.sha256(data).hexdigest()
        assert number == 7 or bytes(found[number].payload) == data
    assert warc.read_records(spark, warc.write_archives(pages.limit(0))).count() == 0


def test_damaged_web_archives_are_not_read(spark):
    pages = spark.createDataFrame([(i, "u", sentence(i, 80)) for i in range(4)], "page_id long, url string, html string")
    index = warc.write_archives(pages)
    archive = index.first().archive.removeprefix("file:")
    with open(archive, "rb") as file:
        members = file.read()
    assert gzip.decompress(members).count(b"WARC/1.1\r\n") == 4
    first = index.filter("offset = 0").first()
    record = gzip.decompress(members[: first.length])
    damaged = zlib.compress(record[:-9] + b"?" + record[-8:], wbits=31)  # made up: one letter changed
    path = f"{archive}.damaged"
    with open(path, "wb") as file:
        file.write(damaged)
    row = index.filter("offset = 0").select("page_id", F.lit(path).alias("archive"), "offset", F.lit(len(damaged)).alias("length"))
    with pytest.raises(PythonException, match="damaged"):
        warc.read_records(spark, row).collect()


def test_fingerprints_find_what_texts_share(spark, odd):
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(odd).collect()}
    texts = [t or "" for t in ODD_TEXTS]

    def alike(a, b):
        x, y = (set(re.findall(r"\S+(?:[^\S\n]+\S+){0,15}", t)) for t in (a, b))
        return len(x & y) / len(x | y) if x | y else 1.0

    for i, text in enumerate(texts):
        following = texts[(i + 1) % len(texts)]
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].near_edited == pytest.approx(alike(text, edited))
        assert found[i].near_next == pytest.approx(alike(text, following))
    assert found[4].fingerprint == found[5].fingerprint != found[8].fingerprint


def test_fingerprints_shuffle_numbers_of_pieces_instead_of_pieces(odd, capsys):
    fingerprints.compare_with_edits(odd).explain("formatted")
    plan = capsys.readouterr().out
    moved = re.findall(r"Exchange\nInput \[\d+\]: \[(.*?)\]", plan)
    assert moved and not [columns for columns in moved if re.search(r"\b_[abc]#", columns)]


def test_language_model_scores(spark, odd):
    found = {r.doc_id: r for r in language_model.score_documents(odd, F.col("doc_id") != 4).collect()}
    tokens = [[*(t or "").encode().lower().split(), None] for t in ODD_TEXTS]
    seen = [w for i, t in enumerate(tokens) if i != 4 for w in t]
    counts = {w: seen.count(w) for w in set(seen)}
    for i, text in enumerate(tokens):
        expected = sum(np.log10((counts.get(w, 0) + 0.1) / (len(seen) + 0.1 * (len(counts) + 1))) for w in text)
        assert found[i].base_score == pytest.approx(expected)
        assert (found[i].n_tokens, found[i].train_tokens) == (len(text), len(seen))
        assert found[i].n_known == sum(w in counts for w in text)
    assert found[4].score > found[4].base_score  # the same text is among the training texts
    assert language_model.score_documents(odd.limit(0), F.lit(True)).count() == 0
