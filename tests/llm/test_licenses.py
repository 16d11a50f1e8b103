from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedwright.llm import jobs
from feedwright.llm.expected import BASE_LICENSE_POSITIONS_SQL
from feedwright.llm.license_expressions import (
    RESTRICTION_SCORES,
    MalformedExpression,
    evaluate,
    to_postfix,
)
from feedwright.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    get_executed_plan,
    with_conflicting_columns,
)

# Synthetic license notices, mapped to their expected labels and scores.
NOTICES = {
    "Released under the MIT\n  License.": (["mit"], 0.1),
    "A permit license, mit licenses, émit license, MIT\xa0License": ([], 0.0),
    "GNU Lesser General Public License": (["lgpl"], 0.4),
    "the Apache License, Version 2.0, or at your option the GNU General Public License": (
        ["apache", "gpl"],
        0.1,
    ),
    "the MIT license and the general-public-license": (["gpl", "mit"], 0.6),
    "MIT License. Photos: all rights reserved. MIT LICENSE": (
        ["mit", "proprietary"],
        1.0,
    ),
    "Licensed under CC BY-NC 4.0.": (["cc-by-nc"], 0.8),
    "/* SPDX-License-Identifier: (MIT OR GPL-3.0-or-later) AND MPL-2.0 */": (
        ["gpl", "mit", "mpl"],
        0.4,
    ),
    "né: SPDX-License-Identifier: GPL-2.0+ WITH Classpath-exception-2.0 applies here": (
        ["gpl"],
        0.4,
    ),
    "SPDX-License-Identifier: MIT. SPDX-License-Identifier: BSD-3-Clause\nor so": (
        ["bsd", "mit"],
        0.1,
    ),
    "SPDX-License-Identifier: (MIT OR": (["mit", "unknown"], 0.7),
    "SPDX-License-Identifier": (["unknown"], 0.7),
}

expression_trees = st.recursive(
    st.sampled_from(sorted(RESTRICTION_SCORES)),
    lambda children: st.tuples(children, st.sampled_from(["and", "or"]), children),
)


def tree_to_tokens(tree, parent_operator: str = "or") -> list[str]:
    """Convert an expression tree to infix tokens, adding parentheses only where precedence requires them."""
    if isinstance(tree, str):
        return [tree]
    left, operator, right = tree
    tokens = [
        *tree_to_tokens(left, operator),
        operator,
        *tree_to_tokens(right, operator),
    ]
    return (
        ["(", *tokens, ")"] if (parent_operator, operator) == ("and", "or") else tokens
    )


def restriction(tree) -> float:
    if isinstance(tree, str):
        return RESTRICTION_SCORES[tree]
    return (min if tree[1] == "or" else max)(restriction(tree[0]), restriction(tree[2]))


@given(expression_trees)
def test_evaluate_matches_recursive_tree_evaluation(tree):
    assert evaluate(tree_to_tokens(tree)).restriction == restriction(tree)


def test_with_operator_has_highest_precedence():
    assert to_postfix("a or b with e and c".split()) == "a b e with c and or".split()


@pytest.mark.parametrize(
    "expression",
    ["", "or mit", "mit or", "mit gpl", "( mit", "mit )", "( )", "mit ( gpl )"],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(MalformedExpression):
        evaluate(expression.split())


def test_labels_and_scores_notices_and_spdx_tags(spark):
    scanned_df = scan_licenses(
        with_conflicting_columns(documents(spark, enumerate(NOTICES)))
    )
    assert {
        text: (row.labels, row.score)
        for text, row in zip(NOTICES, sorted(scanned_df.collect()))
    } == NOTICES
    assert "Exchange" not in get_executed_plan(scanned_df)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


@pytest.mark.parametrize("table", ["odd", "sample"])
def test_job_matches_reference_sql(spark, sample_dir, tmp_path, table):
    data_dir = sample_dir if table == "sample" else str(tmp_path)
    if table == "odd":
        rows = [
            *EDGE_CASE_ROWS,
            *enumerate(NOTICES, start=100),
            (200, "x MIT license " * 300),
        ]
        documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    report_df = jobs.report_licenses(spark, data_dir)
    connection = duckdb.connect().register(
        "documents", pq.read_table(f"{data_dir}/documents.parquet")
    )
    assert collect_row_counts(report_df.drop("labels", "score")) == Counter(
        connection.sql(BASE_LICENSE_POSITIONS_SQL).fetchall()
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in report_df.collect()
    )
