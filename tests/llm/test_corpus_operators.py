import hashlib
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm import chat, exact_dedup, language, packing, pii, quality, sharding, warc
from eventide.session import durable_root, temporary_tables

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def table(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


# Sharding

@pytest.mark.parametrize("one_key", [False, True])
def test_shards_fit_the_limit_and_are_prefixes(spark, one_key):
    rng = random.Random(1)
    rows = [(None if i == 3 else 5 if one_key else i, rng.randint(0, 60), "kept") for i in range(1500)] + [(9999, 5000, "big")]
    placed = sharding.assign_shards(table(spark, rows, "id long, size int, shard string"), ["id"], F.col("size"), 900).collect()
    assert len(placed) == len(rows)
    sizes, counts = {}, {}
    for r in placed:
        sizes[r.shard] = sizes.get(r.shard, 0) + r["size"]
        counts[r.shard] = counts.get(r.shard, 0) + 1
    assert all(sizes[r.shard] == r.shard_bytes and counts[r.shard] == r.shard_rows for r in placed)
    assert all(size <= 900 or counts[shard] == 1 for shard, size in sizes.items())
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)


def test_small_and_empty_tables_are_one_shard_or_none(spark):
    rows = table(spark, [(1, 10), (2, None)], "id long, size int")
    assert {(r.shard, r.shard_depth) for r in sharding.assign_shards(rows, ["id"], F.col("size")).collect()} == {("s", 0)}
    assert sharding.assign_shards(rows.limit(0), ["id"], F.col("size")).count() == 0


def test_written_shards_hold_every_document_once(spark, tmp_path):
    rng = random.Random(3)
    docs = [(i, None if i == 4 else "x" * rng.randint(0, 90), "extra") for i in range(700)]
    sharding.write_shards(table(spark, docs, "doc_id long, text string, rows string"), ["doc_id"], F.octet_length("text"),
                          str(tmp_path / "shards"), 2000)
    back = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted((r.doc_id, r.text, r.rows) for r in back) == docs
    shards = {}
    for r in back:
        shards.setdefault(r.shard[1:], []).append(len(r.text or ""))
    assert all(sum(sizes) <= 2000 for sizes in shards.values())
    # Only what is too large splits: two halves never fit one shard.
    whole = {p: sum(sum(s) for q, s in shards.items() if q.startswith(p)) for shard in shards for p in [shard[:-1]] if shard}
    assert all(size > 2000 for size in whole.values())
    assert all(len(list(folder.glob("*.parquet"))) == 1 for folder in (tmp_path / "shards").glob("shard=*"))


# Exact deduplication

def test_rare_and_frequent_texts_together(spark):
    """Two texts are common; most of the others, in groups of one to three, are below the share that counts as frequent."""
    rows = [(i, "common" if i % 3 == 0 else "often" if i % 50 == 1 else f"text {i // 4}") for i in range(6000)]
    groups = {}
    for i, t in rows:
        groups.setdefault(t, []).append(i)
    docs = table(spark, rows)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.copy_groups(docs).collect()}
    assert got == {i: (max(groups[t]), len(groups[t]), i == max(groups[t])) for i, t in rows}
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(docs).collect()) == sorted(map(max, groups.values()))


def test_largest_id_of_equal_texts_stays(spark):
    rows = [(i, "common") for i in range(400)] + [(1000, "pair"), (1001, "pair"), (2, None), (3000, ""), (7, "Pair"),
                                                  (None, "lost"), (8, "same"), (8, "same")]
    got = exact_dedup.copy_groups(table(spark, rows)).collect()
    texts = {}
    for i, t in rows:
        texts.setdefault(hashlib.sha256((t or "").encode()).hexdigest(), []).append(i)
    assert len(got) == len(rows)
    for r in got:
        ids = texts[r.text_sha256]
        keep = max((i for i in ids if i is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(ids), r.doc_id == keep)
    docs = table(spark, [(*r, "x") for r in rows], "doc_id long, text string, keep_id string")
    clashing = docs.withColumnsRenamed({"keep_id": "_keep"}).withColumns({c: F.lit(c) for c in ("digest", "row", "place", "_digest")})
    same = exact_dedup.drop_copies(clashing)
    assert same.columns == clashing.columns and all(r.digest == "digest" and r.row == "row" for r in same.collect())
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(repr, (r.doc_id for r in kept.collect()))) == sorted(map(repr, [399, 1001, 3000, 7, None, 8]))
    assert exact_dedup.copy_groups(docs.limit(0)).count() == exact_dedup.drop_copies(docs.limit(0)).count() == 0


# Packing

def test_pieces_hold_every_id_once(spark):
    odd = ["", None, "a  b", " a \n b", "<|endoftext|> x", "a b\tc", "中文 😀", "it's 12 3\nfoo\n", "word " * 700]
    rows = [(i, t) for i, t in enumerate(odd)] + [(5, "again")]
    pieces = packing.pack(table(spark, rows).repartition(3), TOKENIZER, length=64)
    got = pieces.collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = sorted((i, np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()) for i, t in rows)
    runs, texts = {}, []
    for p in sorted(got, key=lambda p: (p.sequence_id, p.offset)):
        assert p.length == len(p.ids) // 4 and p.offset == runs.get(p.sequence_id, 0)
        runs[p.sequence_id] = p.offset + p.length
        if p.start == 0:
            texts.append((p.doc_id, bytearray()))
        texts[-1][1].extend(p.ids)
    assert sorted((i, bytes(t)) for i, t in texts) == want
    assert set(list(runs.values())[:-1]) == {64}
    made = packing.sequences(pieces, 64).collect()
    whole = {r.sequence_id: len(r.ids) // 4 for r in made}
    for r in made:
        own = sorted((p for p in got if p.sequence_id == r.sequence_id), key=lambda p: p.offset)
        assert r.doc_ids == [p.doc_id for p in own] and r.ids.startswith(b"".join(p.ids for p in own))
    assert whole.keys() == runs.keys() and all(n == 64 or n & (n - 1) == 0 for n in whole.values())
    assert packing.pack(table(spark, rows).limit(0), TOKENIZER).count() == 0


def test_a_million_spaces_are_packed(spark):
    rows = [(1, " " * 1_000_000 + "a"), (2, "\n" * 1_000_000 + "a")]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = {i: len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for i, t in rows}
    sizes = packing.pack(table(spark, rows), TOKENIZER, length=1 << 18).groupBy("doc_id").agg(F.sum("length"))
    assert dict(sizes.collect()) == want


def test_remembered_words_give_the_same_ids(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 50)
    words, plain = packing.WordTokenizer(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    rng = random.Random(4)
    bits = [" ", " ", "  ", "\n", " \n", "a", "b'", "'s", "é", "中", "12", "?!", "<|endoftext|>", "\0", "\x85", "\u3000", "w" * 50]
    for _ in range(5000):
        text = "".join(rng.choices(bits, k=rng.randint(0, 9)))
        assert words.text_ids(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)


# Quality rules

def plain_repeats(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_counts_equal_a_plain_count():
    rng = random.Random(2)
    for _ in range(200):
        text = "".join(rng.choices(["a ", "bé ", "c\n", "#d ", "\n", "A\t", "x y ", "% "], k=rng.randint(0, 40)))
        words = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
        lines = [line for line in text.split("\n") if line.strip(" \t")]
        got = dict(zip(quality.COUNTS, quality.text_counts(text)))
        assert got["n_words"] == len(words) and got["word_chars"] == sum(map(len, words))
        assert got["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>")
        assert got["n_dup_lines"] == len(lines) - len(set(lines))
        assert got["n_repeat_words"] == plain_repeats(words)


def test_good_texts_stay_and_symbol_noise_goes(spark):
    rng = random.Random(4)

    def text(mark):
        return " ".join("".join(rng.choices("abcdefgh", k=5)) + mark for _ in range(80))

    rows = [(i, text("")) for i in range(60)] + [(100 + i, text("%%%")) for i in range(15)] + [(200, None), (201, "short")]
    kept = {r.doc_id for r in quality.score(table(spark, rows)).where("kept").collect()}
    assert kept == set(range(60))
    docs = table(spark, [(*r, 1) for r in rows], "doc_id long, text string, counts int")
    good = quality.keep_good(docs)
    assert good.columns == docs.columns and {r.doc_id for r in good.collect()} == kept
    assert quality.score(docs.limit(0)).count() == quality.keep_good(docs.limit(0)).count() == 0


# Language

def test_phrases_equal_a_greedy_search():
    samples = {"x": "the cat sat on the mat", "y": "der hund lief um das haus"}
    parser = language.CrossParser(samples)
    for text in ["the cat lief", "zzz", "das haus the", "t"]:
        run = language.letter_runs(text)
        for k, sample in enumerate(samples.values()):
            known, at, n = language.letter_runs(sample).tolist(), 0, 0
            while at < len(run):
                size = max([1, *(s for s in range(1, len(run) - at + 1)
                                 if any(known[i:i + s] == run[at:at + s].tolist() for i in range(len(known))))])
                at, n = at + size, n + 1
            assert parser.phrases([run])[0, k] == n


def test_phrases_go_on_over_long_texts():
    """Texts of thousands of letters, also taken from the sample itself, need as many phrases as one greedy search finds."""
    rng = random.Random(8)
    sample = "".join(rng.choices("abcd ", k=6000))
    parser = language.CrossParser({"one": sample, "two": "ab" * 700})
    texts = [sample[100:5000], sample[7:900] + sample[3000:5500], "ab" * 900 + "ba" * 400, "abx" * 500,
             "".join(rng.choices("abcd ", k=4000)), "a", "b" * 1000]
    runs = [language.letter_runs(t) for t in texts]
    got = parser.phrases(runs)
    for k, known in enumerate((sample, "ab" * 700)):
        known = "".join(map(chr, language.letter_runs(known)))
        for run, counts in zip(runs, got):
            text, at, n = "".join(map(chr, run)), 0, 0
            while at < len(text):
                size = 1
                while at + size < len(text) and text[at:at + size + 1] in known:
                    size += 1
                at, n = at + size, n + 1
            assert counts[k] == n
    assert got[0, 0] == 1


def test_held_out_languages_are_found(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    found = language.document_languages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    right = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    odd = language.identify(table(spark, [(1, None), (2, ""), (3, "12 !"), (4, "中文")]), {"a": "abc", "b": "xyz"})
    assert [r.lang_pred for r in odd.orderBy("doc_id").collect()] == ["und", "und", "und", "a"]
    assert language.identify(docs.limit(3), {}).where("lang_pred = 'und'").count() == 3


# Personal data; all of it is made up for the test

def test_surrogates_keep_type_format_and_identity(spark):
    rows = [(1, "Mrs. Anna Smith met Mr. Smith: ann.s@mail.example.com, ANN.S@MAIL.EXAMPLE.COM."),
            (2, "+1 (609) 555-7713 is +16095557713; 4111-1111-1111-1111 is 4111111111111111."),
            (3, "9807915762804490 is no card, 1.2.3 no address"), (4, None), (5, ""), (6, "from 10.2.3.4 to 10.2.3.5")]
    got = dict(pii.replace_entities(table(spark, rows), "key").collect())
    assert got[3] == rows[2][1] and got[4] is None and got[5] == ""
    names = got[1].replace(":", " ").replace(",", "").split()
    assert names[2] == names[5] != "Smith" and names[6].upper() + "." == names[7] and "@" in names[6]
    phone, _, same, card, _, plain = got[2].replace(") ", ")").replace("+1 ", "+1").rstrip(".").replace(";", "").split()
    digits = [x.translate({ord(c): None for c in "()-"}) for x in (phone, same, card, plain)]
    assert digits[0] == digits[1] != "+16095557713" and digits[2] == digits[3] != "4" + "1" * 15
    first, second = got[6].split()[1::2]
    assert first != second and not {first, second} & {"10.2.3.4", "10.2.3.5"}
    assert dict(pii.replace_entities(table(spark, rows), "key").collect()) == got
    assert pii.replace_entities(table(spark, rows).limit(0), "key").count() == 0


def test_every_part_of_a_titled_name_changes(spark):
    rows = [(1, "Mrs Anna Maria Smith"), (2, "Mr McDonald"), (3, "Mrs Anna Smith-Jones"), (4, "Mr O'Brien"), (5, "Herr J. von Smith"),
            (6, "Mr SMITH"), (7, "Mr Smith's dog"), (8, "Mr Ban Ki-moon"), (9, "4111 1111 1111 1112")]
    got = dict(pii.replace_entities(table(spark, [(i, f"So {t}, I said.") for i, t in rows]), "key").collect())
    new = {i: t.removeprefix("So ").removesuffix(", I said.") for i, t in got.items()}
    for word in ("Anna", "Maria", "Smith", "Donald", "Jones", "Brien", "SMITH", "Ban", "Ki", "moon"):
        assert not any(word in t.replace("-", " ").split() or word in t and len(word) > 3 for t in new.values()), word
    anna, maria, smith = new[1].split()[1:]
    assert anna.endswith("na") and maria.endswith("na") and anna != maria
    assert new[3].startswith(f"Mrs {anna} {smith}-") and new[5] == f"Herr J. von {smith}"
    assert new[6] == f"Mr {smith.upper()}" and new[7] == f"Mr {smith}'s dog"
    assert new[9] == rows[8][1]


def test_phone_numbers_change_and_plain_numbers_stay(spark):
    phones = ["555-123-4567", "555 123-4567", "1-555-123-4567", "06 12 34 56 78", "+33 6 12 34 56 78", "+33 (0)6 12 34 56 78", "020 7946 0958",
              "030 1234567", "02 9374 4000", "+61 2 9374 4000", "+1 609 555 7713", "+16095557714", "(609) 555-7715"]
    plain = ["2024-01-15", "01-02-2024", "01.02.2024 12:30", "1 000 000", "12 345 678", "1990-1995", "978-3-16-148410-0", "978-316-148-4100",
             "5551234567", "0.12345678", "3.141 592", "+10 20 30"]
    rows = list(enumerate(f"at {t}, then" for t in phones + plain))
    got = dict(pii.replace_entities(table(spark, rows), "key").collect())
    assert [t for i, t in rows if got[i] == t] == [t for _, t in rows[len(phones):]]
    for i, old in rows:
        assert "".join("9" if c.isdigit() else c for c in got[i]) == "".join("9" if c.isdigit() else c for c in old)
    assert got[3].startswith("at 0")


def test_taken_surrogates_are_drawn_again(spark, monkeypatch):
    draw = pii.draw
    monkeypatch.setattr(pii, "draw", lambda key, kind, core, ending, attempt: F.when(
        F.lit(attempt == 0), "1.1.1.1").otherwise(draw(key, kind, core, ending, attempt)))
    values = table(spark, [(f"10.0.0.{i}",) for i in range(20)] + [("1.1.1.1",)], "value string")
    new = [r.surrogate for r in pii.surrogates(values, "key").collect()]
    assert len(set(new)) == 21 and not {r.value for r in values.collect()} & set(new)


def test_short_addresses_all_get_surrogates(spark):
    """Every made-up address of two letters is there, so that none of that length is free."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [(i, f"write {a}@{b}.com", "new") for i, (a, b) in enumerate((a, b) for a in letters for b in letters)]
    docs = table(spark, rows, "doc_id long, text string, found string")
    with temporary_tables(spark):
        got = pii.replace_entities(docs, "key").collect()
    new = {r.text for r in got}
    assert len(got) == len(new) == 676 and not new & {t for _, t, _ in rows} and {r.found for r in got} == {"new"}
    assert all(re.fullmatch(r"write [a-z]+@[a-z]\.com", t) for t in new)


def test_tables_with_personal_data_can_be_removed(spark):
    root = Path(durable_root(spark).removeprefix("file:")) / "eventide"
    before = set(root.rglob("*.parquet"))
    with temporary_tables(spark):
        pii.replace_entities(table(spark, [(1, "Mrs Smith")]), "key").collect()
        assert set(root.rglob("*.parquet")) - before
    assert set(root.rglob("*.parquet")) <= before


# Web archives

def test_archives_give_back_every_record(spark, tmp_path):
    big = bytes(random.Random(6).randbytes(3000)) + b"\x1f\x8b\x08\x00WARC/"
    rows = [(f"urn:a:{i}", None if i % 7 == 0 else f"http://x/{i} b\r\nc", big + bytes([i]), None) for i in range(50)]
    rows += [("urn:a:50", "u", None, None), ("urn:a:51", "u", rows[3][2], "urn:a:3")]
    records = spark.createDataFrame(rows, "record_id string, uri string, payload binary, refers_to string")
    archives = warc.write_archives(records.repartition(2), str(tmp_path))
    for size in (700, 5000, 1 << 20):
        got = {r.record_id: r for r in warc.read_archives(archives, size).collect()}
        assert len(got) == 52 == warc.read_archives(archives, size).count()
        for record_id, _, payload, refers_to in rows:
            r = got[record_id]
            assert r.intact and r.refers_to == refers_to and r.payload_bytes == len(payload or b"")
            assert r.payload_digest == hashlib.sha1(payload or b"").hexdigest()
            assert r.payload == (None if refers_to else payload or b"")


def test_a_damaged_record_does_not_hide_the_next(spark, tmp_path):
    def member(name):
        packer = zlib.compressobj(wbits=31)
        return packer.compress(warc.record_bytes(name, None, os.urandom(500), None, "2026-01-01T00:00:00Z")) + packer.flush()

    broken = bytearray(member("b"))
    broken[300:320] = bytes(20)  # made up damage
    path = tmp_path / "x.warc.gz"
    path.write_bytes(member("a") + broken + member("c"))
    got = warc.read_archives(warc.archives_in(spark, str(tmp_path))).collect()
    assert sorted(r.record_id or r.record_type for r in got) == ["a", "c", "damaged"]


def test_an_archive_in_a_payload_is_not_read(spark, tmp_path):
    """Members of a stored archive look like records of their own where a byte range starts inside it."""
    def member(name, payload, level=9):
        packer = zlib.compressobj(level, wbits=31)
        return packer.compress(warc.record_bytes(name, None, payload, None, "2026-01-01T00:00:00Z")) + packer.flush()

    inner = b"".join(member(f"inner {i}", os.urandom(300)) for i in range(300))
    (tmp_path / "x.warc.gz").write_bytes(member("a", b"a") + member("outer", inner, 0) + member("z", b"z"))
    archives = warc.archives_in(spark, str(tmp_path))
    for size in (500, 20_000, 1 << 20):
        got = warc.read_archives(archives, size).collect()
        assert sorted(r.record_id or r.record_type for r in got) == ["a", "outer", "z"]
        assert next(r.payload for r in got if r.record_id == "outer") == inner


def test_large_repeated_payloads_revisit_the_latest_page(spark):
    texts = {1: "x" * 999, 2: "x" * 999, 3: "y" * 1000, 9: "y" * 1000, 4: "y" * 1000, 5: "é" * 500, 6: "é" * 500, 7: None, 8: "",
             10: "z" * 5000}
    pages = table(spark, [(i, t, "kept") for i, t in [*texts.items(), (None, "y" * 1000), (9, "y" * 1000)]],
                  "page_id long, html string, digest string")
    got = [(r.page, r.original) for r in warc.with_revisits(pages, F.col("page_id"), F.col("html")).collect()]
    assert sorted(got, key=str) == sorted(
        [(i, {3: 9, 4: 9, 5: 6}.get(i)) for i in [*texts, None, 9]], key=str)
    assert warc.with_revisits(pages.limit(0), F.col("page_id"), F.col("html")).count() == 0


# Chat text; all turns are made up for the test

def test_turns_survive_their_own_marks(spark):
    marks = ["\\", "###", "</turn>", "\n</turn>\n", "### assistant\n", "\\###", "x\n", "\n", "", "$1"]
    rng = random.Random(7)
    rows = [(c, t, rng.choice(["user", "assistant", None, "a b\n"]), "".join(rng.choices(marks, k=4)))
            for c in range(30) for t in range(5)] + [(99, 0, "assistant", None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = chat.format_conversations(chat.gather_messages(frame, "conv_id", "turn", "role", "text"))
    back = made.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("segments")).alias("loss"))
    for r in back.collect():
        own = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == own
        assert r.loss == "".join(text for role, text in own if role == "assistant")


def test_every_layout_gives_the_same_turns(spark):
    rows = ['{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}],"id":3}',
            '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}', '{"prompt":"q","response":"a"}',
            '{"instruction":"q","input":null,"output":"a"}',
            '{"prompt":"q","messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}]}', '{"foo":1}', "no json", None]
    frame = spark.createDataFrame([(r,) for r in rows], "json string")
    got = [r[0] and [tuple(t) for t in r[0]] for r in frame.select(chat.json_turns(F.col("json"))).collect()]
    assert got == [[("user", "q"), ("assistant", "a")]] * 5 + [None] * 3
    late = table(spark, [('{"messages":[{"role":"system","content":null},{"role":"user","content":"q"}]}',)], "json string")
    assert [tuple(t) for t in late.select(chat.json_turns(F.col("json"))).first()[0]] == [("system", ""), ("user", "q")]
    asked = spark.createDataFrame([("q", "a", 1)], "prompt string, completion string, extra int")
    assert [tuple(t) for t in asked.select(chat.column_turns(asked)).first()[0]] == [("user", "q"), ("assistant", "a")]
