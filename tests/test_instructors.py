"""Tests for instructor identity resolution on synthetic data with known ground truth."""

from collections import Counter, defaultdict
from math import comb
from random import Random

import pytest

from rollbook.identity.instructors import resolve_identities
from rollbook.identity.queries import instructor_identity_resolution
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import LANDED_AT, create_df, section, create_silver_df
from tests.sessions import collect_task_metrics

# (school, year, department, raw instructor value, row count)
MENTIONS = [
    ("north", 2018, "History", "Jon Véla", 9),
    ("north", 2019, "History", "JON  VÉLA", 1),
    ("north", 2019, "History", "Jon Ve\u0301la", 1),
    ("north", 2020, "History", "Jon Vla", 1),
    ("north", 2020, "History", "Mira Okoth; Jon Véla;Staff", 2),
    ("south", 2021, "History", "Jon Vela", 4),
    ("west", 2021, "Physics", "Jon Véla", 4),
    ("north", 2020, "Music", "Ana Lind", 5),
    ("north", 2020, "Music", "Ava Lind", 4),
    ("north", 2020, "Physics", "Ana Lund", 1),
    ("north", 2098, "Dance", "Ava Lind", 1),
    ("west", 2001, "Law", "Tom Reyes", 3),
    ("west", 2022, "Dance", "tom reyes", 3),
    ("west", 2022, "Dance", "STAFF", 3),
    ("west", 2022, "Dance", "Staf", 1),
    ("west", 2022, "Dance", "Stauff", 2),
    ("west", 2022, "Law", "Taff", 1),
    ("west", 2022, "Dance", "李", 1),
    ("west", 2022, "Dance", " ; ", 9),
    ("west", 2022, "Dance", None, 1),
]
PEOPLE = [
    [("north", "Ana Lind")],
    [("north", "Ava Lind")],
    [("north", "Ana Lund")],
    [
        *(
            ("north", name)
            for name in ("Jon Véla", "JON  VÉLA", "Jon Ve\u0301la", "Jon Vla")
        ),
        ("south", "Jon Vela"),
    ],
    [("north", "Mira Okoth")],
    [("west", "Jon Véla")],
    [("west", "Tom Reyes")],
    [("west", "tom reyes")],
    [("west", "Stauff")],
    [("west", "Taff")],
    [("west", "李")],
]


@pytest.fixture(scope="module")
def identities(spark):
    files = defaultdict(list)
    for school, year, department, raw_name, row_count in MENTIONS:
        row = section(Course_Department=department, Instructor_Full_Name=raw_name)
        files[f"{school}/fall_{year}.xlsx"] += [row] * row_count
    return resolve_identities(create_silver_df(spark, files)).collect()


def test_merges_spelling_variants_but_not_different_people_with_same_name(identities):
    spellings_by_id = defaultdict(list)
    for row in identities:
        spellings_by_id[row.instructor_id].append((row.folder, row.spelling))
    assert sorted(map(sorted, spellings_by_id.values())) == sorted(map(sorted, PEOPLE))


def test_canonical_name_is_most_frequent_spelling(identities):
    rows = {(row.folder, row.spelling): row for row in identities}
    assert rows["south", "Jon Vela"].instructor_name == "Jon Véla"
    canonical = rows["north", "Jon Véla"]
    assert (canonical.first_year, canonical.last_year, canonical.row_count) == (
        2018,
        2020,
        11,
    )


def test_pairwise_precision_and_recall_on_synthetic_data(spark):
    """Check match quality on data with name collisions, school changes, uppercase names and typos.

    People who share a name, school and years look like one person with two departments.
    They lower overall precision, so the stricter threshold applies only to everyone else.
    """
    rng = Random(0)
    syllables = "ba ké lin mor su ta vi zan".split()
    first_names, last_names = (
        ["".join(rng.choices(syllables, k=3)) for _ in range(n)] for n in (60, 200)
    )
    rows, true_ids = [], defaultdict(set)
    for person_id in range(3000):
        name = f"{rng.choice(first_names)} {rng.choice(last_names)}".title()
        department = f"Field {rng.randrange(40)}"
        typo_index = rng.randrange(len(name))
        for school in rng.sample(range(30), rng.choice([1, 1, 2])):
            variants = rng.sample(
                [name.upper(), name[:typo_index] + name[typo_index + 1 :], name, name],
                2,
            )
            for spelling in [name] * 4 + variants:
                year = rng.randrange(2015, 2021)
                rows.append((str(school), year, department, spelling, LANDED_AT))
                true_ids[str(school), spelling].add(person_id)
    schema = (
        "folder string, year int, Course_Department string, Instructor_Full_Name string, "
        "landed_at timestamp_ntz"
    )
    resolved = resolve_identities(create_df(spark, schema, rows)).collect()
    labels = [
        (row.instructor_id, true_id)
        for row in resolved
        for true_id in true_ids[row.folder, row.spelling]
    ]

    def count_pairs(keys):
        return sum(comb(size, 2) for size in Counter(keys).values())

    def compute_precision_recall(assignments):
        return [
            count_pairs(assignments) / count_pairs(cluster_ids)
            for cluster_ids in zip(*assignments)
        ]

    ambiguous_ids = {
        person_id for ids in true_ids.values() if len(ids) > 1 for person_id in ids
    }
    unambiguous_labels = [label for label in labels if label[1] not in ambiguous_ids]
    precision, recall = compute_precision_recall(labels)
    assert precision >= 0.94 and recall >= 0.97
    assert min(compute_precision_recall(unambiguous_labels)) >= 0.97


def test_identities_are_independent_of_physical_plan(spark, cluster, odd_dir):
    expected = collect_sorted_rows(instructor_identity_resolution(spark, str(odd_dir)))
    assert expected
    assert_rows_equal(instructor_identity_resolution(cluster, str(odd_dir)), expected)


def test_shuffle_volume_is_bounded_for_multi_year_mentions(cluster, tmp_path):
    def run_resolution():
        assert resolve_identities(create_silver_df(cluster, files)).count() == len(
            sections
        )

    sections = [section(Instructor_Full_Name=letter * 2) for letter in "abcdefghij"]
    files = {f"north/fall_{year}.xlsx": sections for year in range(1901, 2021)}
    task_metrics = collect_task_metrics(cluster, tmp_path, run_resolution)
    shuffle_records = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )
    assert 0 < shuffle_records < 4 * len(sections) * len(files)


def test_empty_input_returns_no_identities(spark, empty_dir):
    assert instructor_identity_resolution(spark, str(empty_dir)).isEmpty()
