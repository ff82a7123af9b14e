import pytest

from newsloom.plans.reports.mart import add_to_mart, gold_story_mart, read_mart
from newsloom.sources.tables import read_sites, read_table
from newsloom.statements import load_statement
from tests.tables import assert_same_rows, run_duckdb_query, record, to_sorted_tuples

FACTS_WITHOUT_KEYS_SQL = f"""
    SELECT DISTINCT
        record_id, site_id, source_name, received_at::date AS day,
        story_url, if(story_url IS NULL, NULL, min(load_no) OVER (PARTITION BY site_id, story_url)) AS story_load,
        name AS author_name, if(name IS NULL, NULL, min(load_no) OVER (PARTITION BY site_id, name)) AS author_load
    FROM (SELECT *, if(received_at < '2025-04-01', 1, 2) AS load_no FROM ({load_statement("feed")}))
    LEFT JOIN sites USING (site_id)"""


@pytest.mark.parametrize("tables", ["awkward_dir", "barren_dir", "empty_dir"])
def test_one_fact_per_record_and_one_surrogate_key_per_dimension_member(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    facts_df = gold_story_mart(spark, data_dir)
    assert_same_rows(
        facts_df.drop("story_key", "author_key"),
        run_duckdb_query(data_dir, FACTS_WITHOUT_KEYS_SQL),
    )
    for key_col, value_col in (
        ("story_key", "story_url"),
        ("author_key", "author_name"),
    ):
        members = {
            (row[key_col], row[value_col] and (row.site_id, row[value_col]))
            for row in facts_df.collect()
        }
        assert (
            len(members) == len(dict(members)) == len({member for _, member in members})
        )
        assert all(
            (surrogate_key > 0) == (member is not None)
            for surrogate_key, member in members
        )


def test_surrogate_keys_are_stable_across_incremental_and_repeated_loads(
    spark, land, warehouse
):
    def load_records(load_no, *records):
        data_dir = land(article_records=records)
        add_to_mart(
            warehouse,
            read_table(spark, data_dir, "article_records"),
            read_sites(spark, data_dir),
            load_no,
        )
        return to_sorted_tuples(
            read_mart(warehouse), "record_id", "story_key", "story_load", "author_key"
        )

    [initial] = load_records(1, record(5, url="m"))
    assert load_records(2, record(5, url="m")) == [initial]
    new_story, existing, same_story = load_records(
        3, record(4, url="a"), record(6, url="m#top")
    )
    assert (existing, same_story[1:]) == (initial, initial[1:])
    assert new_story[1] > initial[1] and new_story[2:] == (3, initial[3])
