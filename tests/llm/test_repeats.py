"""Repeated lines, near duplicates and benchmark questions, against brute force on small rows."""

import random

import numpy as np
from frames import documents, words
from pacewatch.llm import components, decontamination, near_duplicates, prefilter, repeated_lines
from pacewatch.llm.shingles import shingle_set


def reachable(nodes, links):
    """The smallest node reachable from each node."""
    top = {n: n for n in nodes}
    while True:
        before = dict(top)
        for a, b in links:
            top[a] = top[b] = min(top[a], top[b])
        if top == before:
            return top


def test_components_of_chains_and_stars(spark):
    r = random.Random(1)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 200 + i) for i in range(50)] + [(7, 7)]
    links += [(r.randint(300, 400), r.randint(300, 400)) for _ in range(80)]
    want = reachable({n for pair in links for n in pair}, links)
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {
        n: top for n, top in want.items() if n != top
    } | {r.node: r.component for r in found if r.node == r.component}


def edited(text, share, r):
    return " ".join(f"e{r.random()}" if r.random() < share else w for w in text.split())


def test_near_duplicates_match_brute_force(spark):
    r = random.Random(2)
    base = [words(k, r.choice([5, 12, 60, 300])) for k in range(12)]
    texts = [edited(r.choice(base), r.choice([0, 0.005, 0.01, 0.03]), r) for _ in range(150)]
    texts += ["", None, "One two", "one TWO", "three", base[0].upper(), base[0]]
    sets = [shingle_set(t or "", 4) for t in texts]
    links = []
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(np.intersect1d(a, b))
            if len(a) and len(b) and 100 * both >= 80 * (len(a) + len(b) - both):
                links.append((i, j))
    want = reachable(range(len(texts)), links)
    rows = near_duplicates.near_duplicates(documents(spark, texts), width=4).collect()
    assert {row.doc_id: row.component_id for row in rows} == want
    assert {row.doc_id: row.n_shingles for row in rows} == {i: len(s) for i, s in enumerate(sets)}
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    r = random.Random(3)
    base = words(1, 200)
    rows = near_duplicates.near_duplicates(documents(spark, [edited(base, 0.004, r) for _ in range(40)])).collect()
    assert {row.component_id for row in rows} == {0}


def test_blocks_keep_links_past_the_leader(spark, monkeypatch):
    # Chains of small edits: neighbours are alike, far ends and most leaders aren't.
    monkeypatch.setattr(near_duplicates, "BLOCK", 5)
    r = random.Random(9)
    texts = []
    for start in range(4):
        text = words(start, 90).split()
        for _ in range(30):
            text = list(text)
            text[r.randrange(20, 90)] = f"new{r.random()}"
            texts.append(" ".join(text))
    r.shuffle(texts)
    sets = [{tuple(t.split()[k : k + 5]) for k in range(86)} for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    rows = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {row.doc_id: row.component_id for row in rows} == reachable(range(len(texts)), links)


def test_near_copies_are_read_about_once(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 10)
    read = []
    compared = near_duplicates._compared
    monkeypatch.setattr(near_duplicates, "_compared", lambda texts, groups, *rest: read.append(groups.count()) or compared(texts, groups, *rest))
    base = words(1, 400)
    rows = near_duplicates.near_duplicates(documents(spark, [f"{base} end{i}" for i in range(300)])).collect()
    assert {row.component_id for row in rows} == {0}
    assert read == [299 + 30]


def test_near_duplicates_of_very_long_texts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 100_000)
    base = words(1, 150_000)
    rows = near_duplicates.near_duplicates(documents(spark, [base, f"{base} x", f"y {base}", words(2, 50_000)])).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in rows} == {
        0: (149_996, 0), 1: (149_997, 0), 2: (149_997, 0), 3: (49_996, 3)
    }


def test_near_duplicates_of_rows_without_ids_and_of_no_rows(spark):
    docs = documents(spark, [(None, words(1, 20)), (4, words(1, 20)), (4, words(1, 20)), (5, words(1, 20))])
    rows = near_duplicates.near_duplicates(docs).collect()
    assert sorted((row.doc_id or 0, row.component_id or 0, row.kept) for row in rows) == [
        (0, 0, True), (4, 4, True), (4, 4, True), (5, 4, False)
    ]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def without_repeats(texts, least):
    """Delete every run of lines of enough words that occurs earlier, by trying all runs."""
    seen, kept = set(), []
    for text in texts:
        lines = [x for x in text.split("\n") if x.strip()]
        gone, new = set(), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if len(" ".join(run).split()) >= least:
                    if run in seen or run in new:
                        gone.update(range(start, end))
                    new.add(run)
        seen |= new
        kept.append("\n".join(x for i, x in enumerate(lines) if i not in gone))
    return kept


def test_repeated_lines_match_brute_force(spark):
    r = random.Random(4)
    pool = [words(k, r.choice([1, 2, 3, 6, 12])) for k in range(14)]
    texts = ["\n".join(r.choice(pool) for _ in range(r.randint(0, 14))) for _ in range(60)]
    rows = repeated_lines.remove_repeated_lines(documents(spark, texts), min_words=10).collect()
    assert [row.text for row in sorted(rows, key=lambda row: row.doc_id)] == without_repeats(texts, 10)


def test_repeated_lines_of_odd_rows(spark):
    line = words(1, 12)
    docs = documents(spark, [(1, line), (2, f"a\n\n{line}\n\nb"), (2, f"a\n\n{line}\n\nb"), (3, None), (None, line), (4, "")])
    docs = docs.selectExpr("*", "doc_id AS removed_lines", "text AS others")
    rows = repeated_lines.remove_repeated_lines(docs, min_words=10)
    assert sorted(rows.columns) == sorted(docs.columns)
    assert sorted((row.doc_id or 0, row.text or "", row.removed_lines) for row in rows.collect()) == [
        (0, line, 0), (1, line, 0), (2, "a\n\nb", 2), (2, "a\n\nb", 2), (3, "", 0), (4, "", 0)
    ]
    assert repeated_lines.remove_repeated_lines(docs.limit(0), min_words=10).count() == 0


def test_questions_with_other_numbers_names_and_units(spark):
    # The questions are invented.
    items = spark.createDataFrame(
        [(1, "Then Alice Miller has 12 apples and gives Bob 5 apples for 3 dollars in total today."), (2, None), (None, "x"), (3, "too short")],
        "item_id long, text string",
    )
    same = "so Carol Miller has 99 apples, and gives Dan 7 apples for 3 euros in total today"
    docs = documents(spark, [
        f"{words(1, 50)}. {same}. {words(2, 30)}", words(3, 80), None, "", "Alice Miller has 12 apples.", f"{same} {same}",
        "then he has 1,200.5 apples and gives Bob 5 apples for 3 dollars in total today",
    ])
    found = decontamination.contaminated(docs, items).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(0, 1), (5, 1), (6, 1)]
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0
    assert decontamination.contaminated(docs.limit(0), items).count() == 0


def test_slots_must_be_filled_consistently(spark):
    items = spark.createDataFrame([(1, "if 7 is added to 7 and then 7 again what will be the sum")], "item_id long, text string")
    docs = documents(spark, ["if 4 is added to 4 and then 4 again what will be the sum", "if 4 is added to 5 and then 6 again what will be the sum"])
    assert [row.doc_id for row in decontamination.contaminated(docs, items).collect()] == [0]


def test_prefilter_keeps_every_partner(spark):
    rows = spark.range(200_000).withColumnRenamed("id", "doc_id")
    partners = rows.where("doc_id % 97 = 5")
    kept = prefilter.with_likely_partner(rows, partners, "doc_id")
    assert kept.join(partners, "doc_id").count() == partners.count()
    assert kept.count() < 1.05 * partners.count()


def test_one_conflicting_slot_leaves_the_other_matches(spark):
    # The question is invented.
    question = (
        "on the first day of the fair a farmer sells 2 apples from the old garden by the river for 2 dollars and then"
        " walks home where the miller asks how much money the farmer would have made with all the fruit"
    )
    texts = [question.replace("2 apples", "3 apples").replace("2 dollars", "5 dollars"), question.replace("2 apples", "3 apples")]
    items = spark.createDataFrame([(7, question)], "item_id long, text string")
    found = decontamination.contaminated(documents(spark, texts), items).collect()
    length = len(question.split())
    assert all(row.covered >= length - 1 for row in found) and sorted(row.doc_id for row in found) == [0, 1]


def test_questions_in_other_case_or_without_marks(spark):
    # The question is invented.
    question = (
        "Today Alice meets Bob, Carol and Dan at the fair, where Erin sells 3 KM of rope to Frank, and Grace gives Heidi 5 coins;"
        " how many coins does Ivan get from Judy, Karl and Laura?"
    )
    texts = [question.lower(), question.upper(), question.translate(str.maketrans("", "", ",;?")), words(1, 40)]
    items = spark.createDataFrame([(7, question)], "item_id long, text string")
    found = decontamination.contaminated(documents(spark, texts), items).collect()
    length = len(question.split())
    assert sorted((row.doc_id, row.covered, row.item_words) for row in found) == [(k, length, length) for k in range(3)]
