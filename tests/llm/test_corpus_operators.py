"""Corpus operators against brute-force versions, round trips and odd rows.  All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from threatlens.llm import bpe, decontamination, fingerprints, language, ngram_join, pseudo_likelihood, repeats, sharding, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, component_id string, __extra int"


def words(seed: int, count: int) -> str:
    choose = random.Random(seed)
    return " ".join("".join(choose.choice("abcdeéo") for _ in range(choose.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    passage, long = words(1, 60), words(2, 4000)
    texts = [None, "", "   ", "one", "one", passage, passage, long, long + " more", words(3, 80) + " " + passage, passage.replace("a", "A")]
    texts += ["la " * 700, "\U0001f642 " * 40, words(4, 30)[:99], *(words(5, 200) + f" end{n}" for n in range(6)), *(words(n, 40) for n in range(20, 30))]
    return [(n * 7, text, "en" if n % 3 else None, "x", n) for n, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None, size: int) -> frozenset:
    found = (text or "").encode().lower().split()
    return frozenset(tuple(found[i : i + size]) for i in range(max(len(found) - size + 1, 1))) if found else frozenset()


@pytest.mark.parametrize(("size", "threshold"), [(3, 90), (5, 80)])
def test_near_duplicate_groups(docs, rows, nothing, size, threshold):
    sets = {r[0]: shingles(r[1], size) for r in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_groups(docs, size, threshold).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    kept = ngram_join.keep_one_of_each_group(docs, size, threshold)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())
    assert ngram_join.near_duplicate_groups(nothing).count() == 0


@pytest.mark.parametrize("common", [4096, 1])
def test_repeats(docs, rows, nothing, common, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON_TEXTS", common)
    seen, want = set(), {}
    for doc_id, text, *_ in sorted(rows):
        content = (text or "").encode()
        cut = np.zeros(len(content), dtype=bool)
        for at in range(len(content) - 99):
            window = content[at : at + 100]
            cut[at : at + 100] |= window in seen
            seen.add(window)
        want[doc_id] = bytes(b for b, gone in zip(content, cut, strict=True) if not gone)
    got = repeats.cut_repeats(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == want
    for row in got:
        content = (row.text or "").encode()
        assert len(content) - sum(s.end - s.start for s in row.removed) == len(row.kept)
    assert repeats.drop_repeats(docs).columns == docs.columns
    assert repeats.cut_repeats(nothing).count() == 0


@pytest.mark.parametrize("tile", [4096, 4])
def test_near_duplicates_count_all_links(spark, tile, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE_SETS", tile)
    text = words(80, 100)
    texts = [text, text, *(text + f" end{n}" for n in range(12)), text + " " + words(81, 8), words(82, 50), None, None]
    sets = [shingles(t, 3) for t in texts]
    want = {i: sum(i != j and bool(a) and 100 * len(a & b) >= 90 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)}
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.n_links for r in ngram_join.near_duplicate_groups(table, 3, 90).collect()} == want


def test_repeated_rows_keep_one_text(spark):
    passage, other = words(70, 60), words(71, 60)
    texts = [(1, passage), (1, passage), (2, other + " " + passage), (3, other), (3, words(72, 60)), (4, None)]
    table = spark.createDataFrame(texts, "doc_id long, text string").repartition(6)
    got = Counter((r.doc_id, r.text) for r in repeats.drop_repeats(table).collect())
    assert got[1, passage] == 2
    assert got[3, words(72, 60)] == 1
    assert (3, other) not in got
    kept = ngram_join.keep_one_of_each_group(table)
    assert Counter(map(tuple, kept.collect())) == Counter(set(texts))
    assert Counter(r.doc_id for r in repeats.drop_repeats(kept).collect()) == Counter([1, 2, 3, 4])


def test_suffix_family_keeps_first_places():
    choose, family, later, first = random.Random(3), repeats.SuffixFamily(), [], {}
    for _ in range(30):
        batch = [(choose.randrange(50), choose.randrange(9), choose.randrange(99)) for _ in range(20)]
        marks, docs, starts = (np.array(c) for c in zip(*batch, strict=True))
        gone = family.add(marks.astype(np.uint64), docs, starts)
        later += zip(*(c.tolist() for c in gone), strict=True)
        for mark, *place in batch:
            first[mark] = min(first.get(mark, (99, 99)), tuple(place))
    kept = {int(m): (int(d), int(s)) for level in family.levels for m, d, s in zip(*level, strict=True)}
    assert kept == first
    assert len(later) == 600 - len(first)


def test_fingerprints(docs, rows, nothing):
    got = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs).collect()}
    order = sorted(rows, reverse=True)
    texts = {r[0]: r[1] or "" for r in rows}
    for place, (doc_id, *_) in enumerate(order):
        assert got[doc_id].n_chars == len(texts[doc_id])
        if texts[doc_id] == texts[order[(place + 1) % len(order)][0]]:
            assert got[doc_id].near_next == 1.0
    for a in texts:
        for b in texts:
            if texts[a].strip() == texts[b].strip():
                assert got[a].fingerprint == got[b].fingerprint
    assert fingerprints.fingerprint_edits(nothing).count() == 0


def test_sampling_estimates_generalised_jaccard(spark):
    """Over many pairs of weighted texts, the share of equal slots is right on average."""
    choose, pairs, wanted = random.Random(5), [], []
    for n in range(150):
        a, b = (Counter(choose.choices("abcdefgh", [8, 5, 3, 2, 1, 1, 1, 1], k=30)) for _ in range(2))
        wanted.append(sum((a & b).values()) / sum((a | b).values()))
        pairs += [(n, side, ord(t), w) for side, bag in enumerate((a, b)) for t, w in bag.items()]
    terms = spark.createDataFrame(pairs, "pair long, side int, term long, weight long")
    both = fingerprints.sample_slots(terms.withColumn("term", F.xxhash64("term", "pair")), "pair", "side").groupBy("pair").pivot("side", [0, 1]).agg(F.first("slots"))
    got = {r.pair: r.near for r in both.select("pair", fingerprints.likeness("0", "1").alias("near")).collect()}
    errors = np.array([got[n] - want for n, want in enumerate(wanted)])
    assert abs(errors.mean()) < 0.02
    assert errors.std() < 0.09


def test_bpe_matches_public_library_and_decodes(docs, rows, nothing):
    ranks = bpe.read_rank_file()
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN.replace(r"\P{White_Space}", r"\S").replace(r"\p{White_Space}", r"\s"), mergeable_ranks=bpe.ByteBpe(ranks).ranks, special_tokens={})
    got = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks).collect()
    assert {r.doc_id: list(r.token_ids) for r in got} == {r[0]: library.encode_ordinary(r[1] or "") for r in rows}
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in got)
    assert bpe.encode_texts(nothing, ranks).count() == 0


def test_token_totals(docs, rows, nothing):
    ranks = bpe.read_rank_file()
    lengths = [len(r.token_ids) for r in bpe.encode_texts(docs, ranks).collect()]
    got = token_counts.context_totals(token_counts.length_histogram(docs, ranks)).collect()
    assert {r.n_tokens for r in got} == set(lengths)
    for row in got:
        assert row.docs_up_to == sum(n <= row.n_tokens for n in lengths)
        assert row.tokens_up_to == sum(n for n in lengths if n <= row.n_tokens)
        assert row.tokens_kept == sum(min(n, row.n_tokens) for n in lengths)
    assert token_counts.context_totals(token_counts.length_histogram(nothing, ranks)).count() == 0


def test_decontamination_finds_edited_copies(spark, nothing):
    item = words(50, 30)
    edited = item.split()
    edited[7], edited[20] = "changed", "also"
    texts = [words(51, 200) + " " + item + " " + words(52, 50), words(53, 100) + " " + " ".join(edited).upper().replace("É", "é"), words(54, 300), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "two words"), (4, words(55, 20))], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert {(i, r.item_id) for i, r in got.items()} == {(0, 1), (1, 1)}
    assert texts[0].encode()[got[0].start : got[0].end].decode() == item
    assert 0.7 < got[1].score < 1.0
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).orderBy("doc_id").collect()] == [2, 3, 4]
    assert decontamination.find_contamination(nothing, benchmark).count() == 0
    assert decontamination.find_contamination(docs, benchmark.limit(0)).count() == 0


def test_decontamination_finds_changed_copies_of_a_common_item(spark):
    item = words(56, 40)
    edited = item.split()
    edited[2], edited[5] = "changed", "also"
    copies = [item] * 20 + [" ".join(edited), " ".join(item.split()[8:])]
    texts = [words(200 + n, 50) + " " + copy + " " + words(300 + n, 50) for n, copy in enumerate([*copies, ""])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {r.doc_id for r in decontamination.find_contamination(docs, benchmark).collect()} == set(range(len(copies)))


def test_contaminated_rows_without_an_id_are_dropped(spark):
    item = words(90, 30)
    docs = spark.createDataFrame([(None, item), (None, words(91, 30)), (1, words(92, 30) + " " + item)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [tuple(r) for r in decontamination.drop_contaminated(docs, benchmark).collect()] == [(None, words(91, 30))]


def test_shards_are_even_and_stable(docs, nothing):
    shards = [f"s{n}" for n in range(10)]
    table = sharding.fill_table(shards, 997)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    fewer = sharding.fill_table(shards[:-1], 997)
    assert sum(a != b for a, b in zip(table, fewer, strict=True) if a != 9) < 0.1 * 997
    got = sharding.place_on_shards(docs, shards).collect()
    assert len(got) == docs.count()
    assert all(r.shard in shards for r in got)
    assert sharding.place_on_shards(nothing, shards).count() == 0


def test_maximal_segments():
    scores = np.array([4.0, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5])
    assert [(a, b) for a, b, _ in toxicity.maximal_segments(scores)] == [(0, 1), (2, 3), (4, 11)]
    assert toxicity.maximal_segments(-np.ones(3)) == []


def test_toxicity_on_held_out_rows(spark, docs, nothing):
    texts = [(n, words(n + 100, 60) + (" vilex gromp vilex snarb" if n % 4 == 0 else "")) for n in range(400)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n, _ in texts[:300]], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table, labels)
    got = toxicity.score_toxicity(table.where("doc_id >= 300"), model).collect()
    assert np.mean([(r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in got]) > 0.95
    assert all(0 <= r.toxicity <= 1 for r in toxicity.score_toxicity(docs, model).collect())
    assert toxicity.score_toxicity(nothing, toxicity.fit_toxicity(nothing, labels)).count() == 0


def test_toxicity_is_learnt_from_all_labels(spark):
    # Words and labels are made up for the test: each of ten words is in four documents, which are all toxic.
    table = spark.range(30_000).selectExpr("id as doc_id", "if(id < 40, concat('gromp', char(97 + id div 4)), 'plain') as text")
    model = toxicity.fit_toxicity(table, table.selectExpr("doc_id", "int(doc_id < 1000) as toxic"))
    assert model.base == 1000 / 30_000
    # The ten words have one beginning of four letters in common; "plain" counts as a word and as two beginnings.
    assert len(model.features) == 10 + 10 + 1 + 3


def test_labels_are_joined_alike_at_every_size(spark):
    table = spark.createDataFrame([(1, "a"), (2, None), (None, "b"), (3, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 1), (None, 1), (3, None), (4, 0)], "doc_id long, toxic int")
    rows = toxicity._labelled_texts(table, labels)
    assert sorted(map(tuple, rows.collect())) == [("a", 0), ("a", 1)]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan


def test_toxicity_of_equal_neighbours_is_equal(spark):
    # Words and labels are made up for the test.
    texts = [(n, words(n + 100, 60) + (" vilex gromp vilex snarb" if n % 4 == 0 else "")) for n in range(300)]
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n, _ in texts], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(spark.createDataFrame(texts, "doc_id long, text string"), labels)
    copies = spark.createDataFrame([(n, "vilex") for n in range(5)], "doc_id long, text string").coalesce(1)
    scores = {r.toxicity for r in toxicity.score_toxicity(copies, model).collect()}
    clean = toxicity.score_toxicity(copies.limit(1).withColumn("text", F.lit("")), model).first().toxicity
    assert len(scores) == 1
    assert scores.pop() > clean


def test_languages(spark, docs, nothing):
    def text(letters: str, seed: int) -> str:
        lexicon = ["".join(random.Random(f"{letters}{n}").choices(letters, k=6)) for n in range(50)]
        return " ".join(random.Random(seed).choices(lexicon, k=60))

    table = spark.createDataFrame([(n, text("abcde" if n % 2 else "vwxyz", n), "one" if n % 2 else "two") for n in range(80)], "doc_id long, text string, lang string")
    samples = language.learn_languages(table.where("doc_id < 40"))
    assert all(r.lang_pred == r.lang for r in language.identify_languages(table.where("doc_id >= 40"), samples).collect())
    odd = language.identify_languages(docs, samples).collect()
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) for r in odd)
    assert language.identify_languages(nothing, {}).count() == 0


def test_pseudo_likelihood_prefers_the_corpus(spark, docs, nothing):
    table = spark.createDataFrame([(n, "the cat sat on the mat and the dog ran to the cat " * 8) for n in range(30)] + [(99, "qzx jkw vvp zzq xkj " * 8)], "doc_id long, text string")
    network = pseudo_likelihood.fit_network(table)
    got = {r.doc_id: r.mean_log_likelihood for r in pseudo_likelihood.score_documents(table, network).collect()}
    assert got[0] > got[99]
    odd = pseudo_likelihood.score_documents(docs, network).collect()
    assert all((r.mean_log_likelihood is None) == (not r.text) for r in odd)
    assert pseudo_likelihood.score_documents(nothing, pseudo_likelihood.fit_network(nothing)).count() == 0


def test_windows_stay_inside_documents():
    text = next(pseudo_likelihood.text_slices(pa.array(["ab", "c"])))
    assert [w.to_bytes(7, "big") for w in pseudo_likelihood.text_windows(text).tolist()] == [b"\0\0\0ab\0\0", b"\0\0ab\0\0\0", b"\0\0\0c\0\0\0"]


def test_byte_probabilities_sum_to_one_and_scores_add_up(spark):
    """Scores of documents against a loop over their bytes, with the network that a short training gave."""
    texts = ["the cat sat on the mat", "é\0x", "a", "", None, "zz" * 40]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    network = pseudo_likelihood.fit_network(table)

    def window(content: bytes, at: int) -> int:
        around = b"\0\0\0" + content + b"\0\0\0"
        return int.from_bytes(around[at : at + 7], "big")

    start = window(b"the cat", 3) & ~(255 << 24)
    every = np.exp(pseudo_likelihood.log_probabilities(network, np.array([start | byte << 24 for byte in range(256)])))
    assert abs(every.sum() - 1) < 1e-4
    for row in pseudo_likelihood.score_documents(table, network).collect():
        content = (row.text or "").encode()
        each = [float(pseudo_likelihood.log_probabilities(network, np.array([window(content, at)]))[0]) for at in range(len(content))]
        assert row.n_scored == len(content)
        assert abs(row.log_likelihood - sum(each)) < 1e-3 * max(len(each), 1)


def test_contamination_equals_aligning_every_pair(spark):
    """Made-up items and edited copies, in a script without spaces too: the seeds lose nothing that alignment admits."""
    choose = random.Random(60)
    vocabulary = words(61, 80).split()
    chinese = "".join(chr(choose.randrange(0x4E00, 0x4F00)) for _ in range(40))
    items = [" ".join(choose.choices(vocabulary, k=n)) for n in (3, 5, 8, 13, 30, 45)] + [chinese, "two words"]

    def edited(text: str) -> str:
        parts = list(text) if text == chinese else text.split()
        for at in range(0, len(parts), choose.choice([3, 4, 7])):
            parts[at] = choose.choice(["", "新" if text == chinese else "changed", parts[at] + ("一二" if text == chinese else " added words")])
        return ("" if text == chinese else " ").join(parts)

    texts = [" ".join([*choose.choices(vocabulary, k=50), copy, *choose.choices(vocabulary, k=30)]) for item in items for copy in (item, *(edited(item) for _ in range(12)))]
    third = [w if n % 3 else "changed" for n, w in enumerate(items[5].split())]
    texts += [words(62, 100) + " " + " ".join(third), "前文" + chinese + "後文", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    want = {}
    for i, item in enumerate(items):
        _, own = decontamination._word_hashes(next(decontamination.text_slices(pa.array([item]))))
        for d, text in enumerate(texts):
            if text and len(own) >= 3:
                _, found = decontamination._word_hashes(next(decontamination.text_slices(pa.array([text]))))
                score, _, _, same = decontamination.align(own, found)
                if score / len(own) >= 0.5 and same >= min(6, len(own)):
                    want[d, i] = score / len(own)
    got = {(r.doc_id, r.item_id): r.score for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert got == pytest.approx(want)
    assert (len(texts) - 4, 5) in got
    assert (len(texts) - 3, 6) in got


def test_seeds_are_the_words_that_all_documents_use_least(spark):
    words = [f"word{n}" for n in range(20)]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    docs = spark.createDataFrame([(" ".join(words[:6]),)], "text string")
    found = decontamination.read_items(items, docs)
    # 14 of the 20 words are seeds; the six that the documents use are not among them.
    assert set(found.seeds) == set(found.words[0][6:])
