"""Every query that plain SQL can state, compared with DuckDB on the same exports.

Runs on ``sf0.01`` and on ``odd`` (NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import pytest

from tests.conftest import data_dir, duck, rows_of, same_rows
from wikilens.jobs import approx as approx_jobs
from wikilens.jobs import cleaning as cleaning_jobs
from wikilens.jobs import hierarchy as hierarchy_jobs
from wikilens.jobs import operations as operation_jobs
from wikilens.jobs import reports as report_jobs
from wikilens.jobs import tables as table_jobs
from wikilens.plans import audits, authors, cleaning, hierarchy, history, leaves, links, members, operations

CASES = {
    "top_categories_per_author": (report_jobs.top_categories_per_author, authors.TOP_CATEGORIES_PER_AUTHOR_SQL),
    "top_categories_per_author_from_text": (
        report_jobs.top_categories_per_author_from_text,
        authors.TOP_CATEGORIES_PER_AUTHOR_FROM_TEXT_SQL,
    ),
    "top_leaf_categories_stored": (report_jobs.top_leaf_categories_stored, leaves.TOP_LEAF_CATEGORIES_STORED_SQL),
    "top_leaf_categories_derived": (report_jobs.top_leaf_categories_derived, leaves.TOP_LEAF_CATEGORIES_DERIVED_SQL),
    "author_category_counts": (table_jobs.author_category_counts, authors.AUTHOR_CATEGORY_COUNTS_SQL),
    "author_category_lists": (table_jobs.author_category_lists, authors.AUTHOR_CATEGORY_LISTS_SQL),
    "author_edit_totals": (table_jobs.author_edit_totals, authors.AUTHOR_EDIT_TOTALS_SQL),
    "category_author_breadth": (table_jobs.category_author_breadth, authors.CATEGORY_AUTHOR_BREADTH_SQL),
    "top_authors_per_category": (table_jobs.top_authors_per_category, authors.TOP_AUTHORS_PER_CATEGORY_SQL),
    "anonymous_edit_share": (table_jobs.anonymous_edit_share, authors.ANONYMOUS_EDIT_SHARE_SQL),
    "edits_per_month": (table_jobs.edits_per_month, authors.EDITS_PER_MONTH_SQL),
    "stale_lastauthor_rows": (table_jobs.stale_lastauthor_rows, authors.STALE_LASTAUTHOR_ROWS_SQL),
    "current_last_author": (table_jobs.current_last_author, authors.CURRENT_LAST_AUTHOR_SQL),
    "leaf_categories": (table_jobs.leaf_categories, leaves.LEAF_CATEGORIES_SQL),
    "leaf_category_page_counts": (table_jobs.leaf_category_page_counts, leaves.LEAF_CATEGORY_PAGE_COUNTS_SQL),
    "childless_categories_ranked": (table_jobs.childless_categories_ranked, leaves.CHILDLESS_CATEGORIES_RANKED_SQL),
    "duplicate_title_leaves": (table_jobs.duplicate_title_leaves, leaves.DUPLICATE_TITLE_LEAVES_SQL),
    "leaf_definition_mismatch": (table_jobs.leaf_definition_mismatch, leaves.LEAF_DEFINITION_MISMATCH_SQL),
    "empty_leaf_categories": (table_jobs.empty_leaf_categories, leaves.EMPTY_LEAF_CATEGORIES_SQL),
    "subcat_edges": (table_jobs.subcat_edges, leaves.SUBCAT_EDGES_SQL),
    "link_type_summary": (table_jobs.link_type_summary, links.LINK_TYPE_SUMMARY_SQL),
    "links_added_per_month": (table_jobs.links_added_per_month, links.LINKS_ADDED_PER_MONTH_SQL),
    "isolated_categories": (table_jobs.isolated_categories, links.ISOLATED_CATEGORIES_SQL),
    "root_categories": (table_jobs.root_categories, links.ROOT_CATEGORIES_SQL),
    "self_linked_categories": (table_jobs.self_linked_categories, links.SELF_LINKED_CATEGORIES_SQL),
    "dangling_category_links": (table_jobs.dangling_category_links, links.DANGLING_CATEGORY_LINKS_SQL),
    "wanted_categories": (table_jobs.wanted_categories, links.WANTED_CATEGORIES_SQL),
    "redirects_in_categories": (table_jobs.redirects_in_categories, links.REDIRECTS_IN_CATEGORIES_SQL),
    "uncategorized_pages": (table_jobs.uncategorized_pages, links.UNCATEGORIZED_PAGES_SQL),
    "category_parent_lists": (table_jobs.category_parent_lists, links.CATEGORY_PARENT_LISTS_SQL),
    "category_rows_missing": (table_jobs.category_rows_missing, links.CATEGORY_ROWS_MISSING_SQL),
    "category_page_counter_drift": (table_jobs.category_page_counter_drift, links.CATEGORY_PAGE_COUNTER_DRIFT_SQL),
    "category_subcat_counter_drift": (
        table_jobs.category_subcat_counter_drift,
        links.CATEGORY_SUBCAT_COUNTER_DRIFT_SQL,
    ),
    "category_file_counter_drift": (table_jobs.category_file_counter_drift, links.CATEGORY_FILE_COUNTER_DRIFT_SQL),
    "rebuild_category_membership": (table_jobs.rebuild_category_membership, members.REBUILD_CATEGORY_MEMBERSHIP_SQL),
    "category_membership_totals": (table_jobs.category_membership_totals, members.CATEGORY_MEMBERSHIP_TOTALS_SQL),
    "duplicate_membership_rows": (table_jobs.duplicate_membership_rows, members.DUPLICATE_MEMBERSHIP_ROWS_SQL),
    "membership_title_mismatch": (table_jobs.membership_title_mismatch, members.MEMBERSHIP_TITLE_MISMATCH_SQL),
    "page_category_counts": (table_jobs.page_category_counts, members.PAGE_CATEGORY_COUNTS_SQL),
    "input_null_audit": (table_jobs.input_null_audit, audits.INPUT_NULL_AUDIT_SQL),
    "edit_line_rejects": (table_jobs.edit_line_rejects, audits.EDIT_LINE_REJECTS_SQL),
    "category_title_variants": (table_jobs.category_title_variants, audits.CATEGORY_TITLE_VARIANTS_SQL),
    "author_name_variants": (table_jobs.author_name_variants, authors.AUTHOR_NAME_VARIANTS_SQL),
    "category_co_membership": (approx_jobs.category_co_membership, members.CATEGORY_CO_MEMBERSHIP_SQL),
    "daily_category_edits": (table_jobs.daily_category_edits, authors.DAILY_CATEGORY_EDITS_SQL),
    "author_activity_sessions": (table_jobs.author_activity_sessions, authors.AUTHOR_ACTIVITY_SESSIONS_SQL),
    "category_member_counts": (table_jobs.category_member_counts, members.CATEGORY_MEMBER_COUNTS_SQL),
    "author_topic_profiles": (hierarchy_jobs.author_topic_profiles, hierarchy.AUTHOR_TOPIC_PROFILES_SQL),
    "unreachable_categories": (hierarchy_jobs.unreachable_categories, hierarchy.UNREACHABLE_CATEGORIES_SQL),
    "redundant_category_memberships": (
        hierarchy_jobs.redundant_category_memberships,
        hierarchy.REDUNDANT_CATEGORY_MEMBERSHIPS_SQL,
    ),
    "clean_category_links": (cleaning_jobs.clean_category_links, cleaning.CLEAN_CATEGORY_LINKS_SQL),
    "load_edit_lines": (cleaning_jobs.load_edit_lines, cleaning.LOAD_EDIT_LINES_SQL),
    "category_merge_candidates": (cleaning_jobs.category_merge_candidates, cleaning.CATEGORY_MERGE_CANDIDATES_SQL),
    "last_author_history": (cleaning_jobs.last_author_history, history.LAST_AUTHOR_HISTORY_SQL),
    "last_editor_when_linked": (cleaning_jobs.last_editor_when_linked, history.LAST_EDITOR_WHEN_LINKED_SQL),
    "author_worklists": (cleaning_jobs.author_worklists, history.AUTHOR_WORKLISTS_SQL),
    "rebuild_category_table": (table_jobs.rebuild_category_table, links.REBUILD_CATEGORY_TABLE_SQL),
}

OPERATIONS = {
    "scan_table": operations.SCAN_TABLE_SQL,
    "scan_tsv": operations.SCAN_TSV_SQL,
    "write_report": authors.TOP_CATEGORIES_PER_AUTHOR_SQL,
    "project_by_position": operations.PROJECT_BY_POSITION_SQL,
    "project_named": operations.PROJECT_NAMED_SQL,
    "filter_childless": operations.FILTER_CHILDLESS_SQL,
    "filter_subcat_links": operations.FILTER_SUBCAT_LINKS_SQL,
    "join_links_to_pages": operations.JOIN_LINKS_TO_PAGES_SQL,
    "anti_join_parents": operations.ANTI_JOIN_PARENTS_SQL,
    "join_members_to_leaves": operations.JOIN_MEMBERS_TO_LEAVES_SQL,
    "distinct_subcategories": operations.DISTINCT_SUBCATEGORIES_SQL,
    "group_values": operations.GROUP_VALUES_SQL,
    "count_author_category": authors.AUTHOR_CATEGORY_COUNTS_SQL,
    "count_pages_per_leaf": operations.COUNT_PAGES_PER_LEAF_SQL,
    "top_k_per_group": operations.TOP_K_PER_GROUP_SQL,
    "sort_desc": operations.SORT_DESC_SQL,
    "top_k": operations.TOP_K_SQL,
    "cast_columns": operations.CAST_COLUMNS_SQL,
    "format_report_line": operations.FORMAT_REPORT_LINE_SQL,
    "split_fields": operations.SPLIT_FIELDS_SQL,
}
CASES.update({name: (getattr(operation_jobs, name), sql) for name, sql in OPERATIONS.items()})

ORDERED = {"top_leaf_categories_stored", "top_leaf_categories_derived", "sort_desc", "top_k"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, tmp_dir, name, folder):
    path = data_dir(folder)
    job, sql = CASES[name]
    actual = rows_of(job(spark, path))
    expected = duck(path).execute(sql).fetchall()
    if name in ORDERED:
        assert actual == [tuple(r) for r in expected]
    else:
        assert same_rows(actual, expected)


def test_childless_ranking_starts_with_top_five(spark):
    from wikilens.sources.tables import WikiTables

    path = data_dir("sf0.01")
    category = WikiTables(spark, path).category
    first = leaves.childless_categories_ranked(category).where("position <= 5").orderBy("position")
    top = leaves.top_leaf_categories_stored(category)
    assert [(r.category, r.num_pages) for r in first.collect()] == [tuple(r) for r in top.collect()]
