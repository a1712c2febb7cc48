"""Record linkage on people made up for the test."""

import random

from helpers import D
from ledgerloom.operators.linkage import learn, link_records, match_probability

PEOPLE = "id string, name string, dob date, city string, province string"


def people(n, seed=3):
    rng = random.Random(seed)
    def word():
        return "".join(rng.choice(["ka", "lo", "mi", "ter", "san", "vo", "bri", "du"]) for _ in range(3)).title()
    return [(f"P{i:04}", f"{word()} {word()}", D(1950 + rng.randrange(50), 1 + rng.randrange(12), 1 + rng.randrange(28)),
             f"City {rng.randrange(12)}", f"Province {rng.randrange(5)}") for i in range(n)]


def test_spelling_variants_are_linked_and_strangers_are_not(spark):
    listed = people(400)
    def variant(i, row):
        _, name, dob, city, province = row
        first, last = name.split()
        forms = [name, f"{last} {first}", name.upper(), first[:-1] + " " + last, first[1] + first[0] + first[2:] + " " + last]
        return f"record {i}", forms[i % 5], None if i % 5 == 0 and i % 4 == 0 else dob, "Elsewhere" if i % 7 == 0 else city, province
    partner = [variant(i, row) for i, row in enumerate(listed)] + [(f"record {i}", *row[1:]) for i, row in enumerate(people(100, 99), 400)]
    partner += [("no name", None, D(1960, 1, 1), None, None), ("nothing", None, None, None, None)]
    links = link_records(spark.createDataFrame(partner, PEOPLE.replace("id", "record", 1)), spark.createDataFrame(listed, PEOPLE), "record", "id").collect()
    right = sum(r.record == f"record {int(r.id[1:])}" for r in links)
    assert right >= 0.99 * len(links) and right >= 0.95 * len(listed)
    assert all(0.9 <= r.match_probability <= 1 for r in links)


def test_empty_lists_have_no_links(spark):
    empty = spark.createDataFrame([], PEOPLE)
    assert link_records(empty.withColumnRenamed("id", "record"), empty, "record", "id").count() == 0


def test_learning_finds_how_often_matches_disagree():
    unrelated = {"name": [0.001, 0.001, 0.01, 0.988], "dob": [0.0001, 0.9999], "city": [0.1, 0.9], "province": [0.2, 0.8]}
    def pattern(name, city):
        return {"name": name, "dob": 0, "city": city, "province": 0}
    matches, prior = learn([(pattern(0, 0), 600), (pattern(0, 1), 300), (pattern(1, 0), 100), (pattern(3, 1), 40)], unrelated, 1_000_000)
    assert abs(matches["city"][1] - 0.3) < 0.02 and abs(prior - 0.001) < 0.0002
    assert match_probability(pattern(0, 0), matches, unrelated, prior) > 0.99 > 0.5 > match_probability(pattern(3, 1), matches, unrelated, prior)
