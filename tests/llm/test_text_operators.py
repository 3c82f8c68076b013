"""Each operator against a direct statement of its result, on rows that include odd ones."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import xxhash

from payoutwatch.llm import line_dedup, packing, pieces, quality, sharding, simhash, substring_dedup, toxicity

WORDS = "the harbour light turned slowly while seven grey boats waited for wind and rain to pass".split()


def prose(seed: int, lines: int = 4, words: int = 12) -> str:
    r = random.Random(seed)
    return "\n".join(" ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(words)) + "." for _ in range(lines))


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, prose(1)), (5, prose(1)), (6, "é\x1cß ﬁ ▁ 😀\r\n" * 3), (7, prose(2, 400))]


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_quality_rules(docs):
    noisy = prose(3) + "\n" + "\n".join("Home | About | News | Shop | Help | Contact | Login" for _ in range(8))
    rows = by_id(quality.quality_report(docs(*ODD, (8, noisy), (9, "a b c d e f " * 9), (10, prose(5) + "\nRead more."))))
    assert rows[4].kept and rows[5].kept and rows[7].kept and rows[10].kept
    assert not rows[8].kept
    assert [rows[i].base_failed for i in (1, 2, 3, 9)] == [True] * 4
    assert rows[9].n_repeat_words == rows[9].n_words == 54
    text = ODD[5][1]
    assert rows[6].word_chars == sum(map(len, re.findall(r"[^\x20\x09-\x0D]+", text)))
    assert rows[8].n_symbols == 8 * 6 and rows[8].n_dup_lines == 7


def test_boilerplate_needs_whole_phrases():
    prose_lines = [
        "She baked a cookie for her brother.", "The catalog includes forty maps of the coast.", "They were cataloging the finds.",
        "On the train she liked to read more than he did.", "The log in the fire had burnt out.",
    ]
    notices = ["Read more", "» Log in", "Click here to start!", "This site uses cookies.", "© 2024 Harbour Press. All rights reserved."]
    assert [quality.line_fails(line.encode(), quality.QualityRules()) for line in prose_lines] == [None] * 5
    assert [quality.line_fails(line.encode(), quality.QualityRules()) for line in notices] == ["boilerplate"] * 5


def test_cleaned_documents_keep_their_columns(docs):
    source = docs(*ODD, (8, prose(5) + "\nRead more."))
    cleaned = quality.clean_documents(source)
    assert cleaned.schema == source.schema
    row = by_id(cleaned)[8]
    assert row.text == prose(5) and row.n_chars == len(prose(5)) and row.kept == "x"


@pytest.mark.parametrize("copies", [0, 300])
def test_shards_are_even_and_gapless(docs, copies):
    rows = [*ODD, *((100 + i, prose(i, 1 + i % 5)) for i in range(300)), *((1000 + i, prose(9)) for i in range(copies))]
    found = sharding.shard_by_bytes(docs(*rows), range_rows=50).collect()
    texts = dict(rows)
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for r in found:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
    largest = max(r.size for r in found)
    sizes = [sum(r.size for r in found if r.shard == s) for s in range(8)]
    assert max(sizes) - min(sizes) <= 2 * largest
    for s in range(8):
        slots = sorted(r.slot for r in found if r.shard == s)
        assert slots == list(range(len(slots)))


def test_repeated_lines(docs):
    line = "seven grey boats waited for wind"
    edited = ["seven grey boats waited for rain", "seven boats waited for wind", "seven grey old boats waited for wind"]
    far = "seven red boats waited for rain"
    text = by_id(line_dedup.drop_repeated_lines(docs(*ODD, (10, line), (11, "\n".join([*edited, far, "yes"])), (12, f"yes\n{line}"))))
    assert text[10].text == line
    assert text[11].text == "yes"  # the last long line is one word from the first, which went itself
    assert text[12].text == ""  # short lines go if they repeat exactly
    assert text[1].text is None and text[2].text == "" and text[3].text == " \n\t"
    assert text[4].text == prose(1) and text[5].text == "" and text[5].n_chars == 0


def test_short_and_unspaced_lines(docs):
    han = "今天的天气非常好我们去公园散步"
    text = by_id(line_dedup.drop_repeated_lines(docs(
        (1, f"Read more\n\n{han}\nwww.example.org/one"), (2, f"Read less\nRead more\n\n{han}\nwww.example.org/two"), (3, han.replace("公", "花") + "\nnew"),
    )))
    assert text[1].text == f"Read more\n\n{han}\nwww.example.org/one"
    assert text[2].text == "Read less\n\nwww.example.org/two" and text[3].text == "new"


def test_within_one_word():
    assert line_dedup.within_one_word("a b c", "a c") and line_dedup.within_one_word("a b c", "a x c")
    assert not line_dedup.within_one_word("a b c", "b a c") and not line_dedup.within_one_word("a b c", "a")


def test_packing_places_every_id_once(docs, tokenizer_dir):
    from tokenizers import Tokenizer

    with open(f"{tokenizer_dir}/word_bpe_49k.json") as file:
        model = file.read()
    tokenizer = Tokenizer.from_str(model)
    rows = [*ODD, (8, "<|ENDOFTEXT|> <|endoftext|>x Don't STOP, ÉA."), *((100 + i, prose(i, 1 + i % 9)) for i in range(200))]
    found = packing.pack_documents(docs(*rows), model, window=256).collect()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted((r for r in found if r.doc_id == doc_id), key=lambda r: r.start)
        at = 0
        for r in own:
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    sequences: dict = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 256
    assert sum(sequences.values()) > 0.9 * 256 * len(sequences)


def test_pieces_match_the_library(docs, tokenizer_dir):
    from sentencepiece import SentencePieceProcessor

    with open(f"{tokenizer_dir}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    library = SentencePieceProcessor(model_proto=model)
    digests = by_id(pieces.round_trip_digests(docs(*ODD), model))
    spans = by_id(pieces.encode_documents(docs(*ODD), model))
    for doc_id, text in ODD:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert spans[doc_id].ids == ids
        assert digests[doc_id].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
        assert spans[doc_id].begins[1:] == [0, *spans[doc_id].ends[1:-1]][: len(ids) - 1]
        assert spans[doc_id].ends[-1] == len((text or "").encode())
    decoded = by_id(pieces.decode_ids(pieces.encode_documents(docs(*ODD), model), model))
    assert {i: r.text for i, r in decoded.items()} == {i: library.decode(spans[i].ids) for i, _ in ODD}


def test_any_stored_ids_decode(spark, tokenizer_dir):
    from sentencepiece import SentencePieceProcessor

    with open(f"{tokenizer_dir}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    library = SentencePieceProcessor(model_proto=model)
    euro = [library.piece_to_id(f"<0x{b:02X}>") for b in "€".encode()]
    lists = [None, [], [library.bos_id()], euro, euro[:2], [*euro[1:], 400], [400, 500, 600], [library.unk_id()]]
    table = spark.createDataFrame([*enumerate(lists), (90, [None, 400]), (91, [10**9, -5])], "doc_id long, ids array<long>")
    found = {r.doc_id: r.text for r in pieces.decode_ids(table, model).collect()}
    unknown = library.unk_id()
    assert found == {
        0: None, 1: "", **{i: library.decode(x) for i, x in enumerate(lists) if x},
        90: library.decode([unknown, 400]), 91: library.decode([unknown, unknown]),
    }
    assert pieces.decode_ids(table.where("doc_id < 0"), model).count() == 0
    assert pieces.round_trip_digests(table.selectExpr("doc_id", "'x' AS text").where("doc_id < 0"), model).count() == 0


def test_filter_holds_every_key(spark):
    keys = np.random.default_rng(3).integers(-(1 << 62), 1 << 62, 3000)
    keys[:3] = -1, 0, toxicity.FILTER_BITS
    bits = toxicity.key_filter(spark.createDataFrame([(int(k),) for k in keys[:2000]], "key long"))
    assert toxicity.may_hold(bits, keys[:2000]).all() and toxicity.may_hold(bits, keys[2000:]).sum() < 5


def test_character_map_matches_the_library():
    from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

    library = SentencePieceNormalizer(rule_name="nmt_nfkc", escape_whitespaces=True, remove_extra_whitespaces=True)
    spec = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    encoder = pieces.PieceEncoder.__new__(pieces.PieceEncoder)
    encoder.map = pieces.CharacterMap(spec.precompiled_charsmap)
    encoder.trim, encoder.dummy_prefix = spec.remove_extra_whitespaces, spec.add_dummy_prefix
    for text in ("ﬁne  ＡＢＣ ", " ½ kg\t㌔ é", "plain", "カ゛ ①②", "  "):
        normal, offsets = encoder.normalise(text)
        assert normal == library.normalize(text)
        assert len(offsets) == len(normal.encode()) + 1 and (np.diff(offsets) >= 0).all()


def test_simhash_groups_match_all_pairs(docs):
    rows = [*ODD, *((100 + i, prose(i)) for i in range(40)), *((200 + i, prose(i, 60) + " end") for i in range(20)), *((300 + i, prose(i, 60)) for i in range(20))]
    found = by_id(simhash.near_duplicate_groups(docs(*rows)))
    prints = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert {i: (int(r.fingerprint, 16), r.component_id) for i, r in found.items()} == {i: (prints[i], group[i]) for i in prints}
    kept = simhash.first_of_each_group(docs(*rows))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_repeated_rows_leave_one_document(docs):
    rows = [(1, prose(1)), (1, prose(1)), (2, prose(1)), (3, prose(3))]
    assert sorted(r.doc_id for r in simhash.first_of_each_group(docs(*rows)).collect()) == [1, 3]


def test_repeated_passages_match_a_count_of_all_windows(docs):
    shared = prose(77, 9)
    rows = [*ODD, (10, "ab" * 400), (11, "x" + shared + "y"), (12, "z" + shared), (13, shared[:450] + prose(5)), (14, "é" * 300)]
    raw = {i: (t or "").encode() for i, t in rows}
    count: dict = {}
    for b in raw.values():
        for i in range(len(b) - 399):
            count[b[i : i + 400]] = count.get(b[i : i + 400], 0) + 1
    for doc_id, r in by_id(substring_dedup.passage_report(docs(*rows))).items():
        b = raw[doc_id]
        gone = bytearray(len(b))
        for i in range(len(b) - 399):
            if count[b[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        rest = bytes(x for x, g in zip(b, gone) if not g)
        assert (r.n_bytes, r.n_removed, r.kept_sha256) == (len(b), sum(gone), hashlib.sha256(rest).hexdigest())
        assert r.n_spans == len(re.findall(b"\1+", bytes(gone)))
    source = docs(*rows)
    assert substring_dedup.drop_repeated_passages(source).schema == source.schema


def test_crowded_keys_are_split_without_losing_repeats(docs):
    shared = prose(77, 3)[:300]
    rows = [(i, prose(1000 + i, 2) + shared + prose(2000 + i, 2)) for i in range(200)]
    rows += [(500 + i, "x" * i + rows[i][1]) for i in range(20)] + [(600, "ab" * 900), (601, rows[3][1]), (601, rows[3][1])]
    texts = docs(*rows).selectExpr("text", "xxhash64(doc_id, text) AS doc")
    sizes = substring_dedup._shared_segments(texts, 400, 64, 20_000).where("mixed").groupBy("key", "content").agg({"windows": "max"})
    assert max(r[1] for r in sizes.groupBy("key").agg({"max(windows)": "sum"}).collect()) < 20_000
    fine, whole = (
        sorted(map(tuple, substring_dedup.repeated_spans(docs(*rows), index_bytes=n).distinct().collect())) for n in (20_000, 1 << 30)
    )

    def covered(spans):
        found: dict = {}
        for doc, begin, end in spans:
            found.setdefault(doc, set()).update(range(begin, end))
        return found

    assert covered(fine) == covered(whole) and len(covered(whole)) == 42


def test_toxicity_separates_held_out_documents(spark, docs):
    # "blarg" and "snerk" stand in for abusive words.
    r = random.Random(4)
    rows, labels = [(9001, None), (9002, "")], []
    for i in range(1200):
        toxic = i % 4 == 0
        words = prose(i).split(" ")
        if toxic:
            words[3::9] = [r.choice(("blarg", "snerk"))] * len(words[3::9])
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    found = toxicity.toxicity_scores(docs(*rows), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(found) == len(rows) and all(0 <= x.score <= 1 for x in found)
    held = [x for x in found if x.held_out and x.doc_id < 9000]
    assert all(x.held_out == (zlib.crc32(str(x.doc_id).encode()) % 4 == 2) for x in found)
    assert sum(x.predicted == (x.doc_id % 4 == 0) for x in held) > 0.97 * len(held)


def test_columns_named_like_results_do_no_harm(spark, docs):
    named = docs(*((i, prose(i)) for i in range(40))).selectExpr("*", "1 AS evidence", "2 AS toxic", "3 AS text_key")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    assert toxicity.toxicity_scores(named, labels).count() == 40


def test_toxicity_counts_words_by_what_they_follow(docs):
    # "blarg" stands in for an abusive word.
    rows = [(i, "you blarg", 1) for i in range(50)] + [(90, "Old blarg, old blarg", 1), (91, "old blarg", 0), (92, None, 0)]
    labelled = docs(*(r[:2] for r in rows)).drop("kept", "n_chars")
    labelled = labelled.withColumn("toxic", (labelled.doc_id <= 90).cast("int"))
    pairs = toxicity.pair_counts(labelled)
    assert sorted((r.ordinary, r.toxic) for r in pairs.collect()) == [(0, 1), (0, 50), (0, 50), (1, 1), (1, 2)]
    # "blarg" follows two words however often, "old" the start of a text and "blarg".
    assert sorted((r.ordinary, r.toxic) for r in toxicity.word_counts(pairs).collect()) == [(0, 1), (1, 2), (1, 2)]


def test_copies_of_a_text_are_weighed_once(docs):
    every = np.full(toxicity.FILTER_BITS // 8, 255, np.uint8)
    copies = docs((1, "one two two two"), *((i, "three four five") for i in range(2, 60)))
    found = toxicity.pairs_to_weigh(copies, toxicity.Weights(None, None, every, every)).collect()
    assert len(found) == 6 and sum(r["size"] for r in found) == 6


def test_toxicity_learns_from_every_fold_but_the_held_out_one(spark, docs):
    # "blarg" and "snerk" stand in for abusive words; "blarg" is labelled in fold 3 only.
    rows, labels = [], []
    for i in range(1600):
        fold = zlib.crc32(str(i).encode()) % 4
        toxic = i % 3 == 0
        words = prose(i).split(" ")
        if toxic:
            words[3::9] = ["snerk" if fold < 2 else "blarg"] * len(words[3::9])
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    found = toxicity.toxicity_scores(docs(*rows), spark.createDataFrame(labels, "doc_id long, toxic int"))
    held = found.where("held_out").collect()
    assert sum(x.predicted == (x.doc_id % 3 == 0) for x in held) > 0.97 * len(held)


def test_empty_tables_give_no_rows(spark, docs, tokenizer_dir):
    none = docs((1, "x")).where("doc_id < 0")
    with open(f"{tokenizer_dir}/word_bpe_49k.json") as file:
        assert packing.pack_documents(none, file.read()).count() == 0
    for job in (
        quality.quality_report, quality.clean_documents, sharding.shard_by_bytes, line_dedup.drop_repeated_lines,
        simhash.near_duplicate_groups, substring_dedup.passage_report, substring_dedup.drop_repeated_passages,
    ):
        assert job(none).count() == 0
    assert toxicity.toxicity_scores(none, spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
