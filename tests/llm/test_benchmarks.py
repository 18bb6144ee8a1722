from tidewater.llm.benchmarks import find_leaks

ITEM = (
    "A train leaves the station at 40 km per hour while Maria, who waited 15 minutes, follows it "
    "at 60 km per hour; after how many minutes does she reach the train that left at 40 km per hour?"
)
CHANGED = ITEM.replace("40", "35").replace("60", "90").replace("Maria", "Jonas").replace("15", "1,200")


def leaks(spark, texts, items):
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    return {(r.doc_id, r.item_id): r.n_windows for r in find_leaks(docs, benchmark).collect()}


def test_copies_and_new_values_are_found_and_clean_texts_are_not(spark):
    filler = "Some harbours keep a record of every ship that passes by at night. " * 5
    texts = [
        filler,
        filler + ITEM + filler,
        filler + "\n" + CHANGED.upper().lower() + " " + filler,
        "Well. " + CHANGED,
        None,
        "",
        "40 60 15 40 " * 30,
        "Anna, Berta, Carla, " * 3000,
    ]
    found = leaks(spark, texts, [ITEM, None, "", "42", "Name the smallest odd prime."])
    assert {doc for doc, item in found} == {1, 2, 3}
    assert {item for doc, item in found} == {0}


def test_capitals_with_accents(spark):
    item = "À l'été, où étaient les élèves de l'école près du café?"
    assert leaks(spark, ["OUI! " + item.upper()], [item])


def test_slots_must_be_consistent(spark):
    item = "put 7 here and then 7 there"
    assert leaks(spark, ["so put 9 here and then 9 there"], [item])
    assert not leaks(spark, ["so put 9 here and then 8 there"], [item])


def test_short_items_are_found_whatever_stands_before_them(spark):
    items = ["Name the smallest odd prime.", "Tom has 3 apples and buys 4 more at noon.", "Minutes after noon the ship sails."]
    texts = [
        "please Name the smallest odd prime.",
        "so Tom has 3 apples and buys 4 more at noon.",
        "Well. Jonas has 5 apples and buys 2 more at noon.",
        "at 12 Minutes after noon the ship sails.",
        "jonas has 5 apples and buys 2 more at noon",
    ]
    assert leaks(spark, texts, items) == {(0, 0): 1, (1, 1): 1, (2, 1): 1, (3, 2): 1}


def test_items_of_mostly_numbers_are_found_as_exact_copies_only(spark):
    item = "What comes next: 2, 4, 8, 16, 32, 64, 128?"
    long = "Continue: 3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8, 9, 7, 9"
    texts = ["so " + item + " Well.", "so " + item.replace("16", "17"), "Now " + long + " and on", "1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12"]
    assert leaks(spark, texts, [item, long]) == {(0, 0): 1, (2, 1): 7}


def test_words_at_the_edge_of_a_row_ignore_the_next_row(spark):
    items = ["put 7 here, take vitamin A", "a ship sails from 7 to 7.", "7 ships sail from here"]
    # Four times, so that rows lie side by side in a partition.
    found = leaks(spark, ["so " + items[0] + " now", "so " + items[1]], items * 4)
    assert found == {(k % 3, k): 1 for k in range(12) if k % 3 < 2}


def test_short_items_repeated_rows_and_empty_tables(spark):
    item = "Name the smallest odd prime."
    assert leaks(spark, ["please NAME the smallest odd prime now", "name the smallest"], [item, item]) == {(0, 0): 1, (0, 1): 1}
    assert leaks(spark, [], [item]) == {} == leaks(spark, ["a b c d e f g"], [])


def test_a_shared_instruction_is_no_leak_but_whole_items_are(spark):
    # Made-up benchmark items that begin alike, and documents that quote only how they begin.
    head = "Read the following question with care and choose the one best answer from the list below. "
    things = "anchor rope sail mast keel rudder deck hull cabin winch buoy chart lamp oar net hook pump valve chain flag".split()
    items = [f"{head}Which {a} did the old sailor of the {b} mend before the storm came in?" for a, b in zip(things, things[1:] + things[:1])]
    quotes = [f"Our teacher {k} always said: {head}Which we did, day after day, until it was dark." for k in range(50)]
    copies = [f"Here it is. {item} Nobody knew." for item in items[:3]]
    assert set(leaks(spark, quotes + copies, items)) == {(50 + k, k) for k in range(3)}


def test_items_of_one_template_are_found(spark):
    items = [f"A ship carries {n} boxes and unloads {n + 3} of them at noon; how many remain?" for n in range(10, 30)]
    found = leaks(spark, ["So: " + items[4] + " Well.", "A ship carries boxes and unloads them."], items)
    assert {doc for doc, _ in found} == {0} and (0, 4) in found


def test_very_short_items_are_found_where_they_stand_alone(spark):
    items = ["Name a prime.", "Why?", "2 + 2 = 4"]
    texts = ["Well. Name a prime. Good.", "please name a prime number", "why", "that is why it sank", "Sum: 2 + 2 = 4", "2 + 2 = 5"]
    assert set(leaks(spark, texts, items)) == {(0, 0), (2, 1), (4, 2)}
