"""Main text extraction from web pages using site style trees (Yi, Liu and Li, 2003).

Each host's page trees are merged by aggregating their branches. A merged node is important if the
layout of its children varies across pages (presentation importance), or if its text blocks appear
on few pages (content importance). Both measures are entropy-based. Branches with unimportant nodes
are then pruned from each page. Tasks process one page at a time and never load a whole site.

Entropy is uninformative for single-page sites and misclassifies rotating ads and user comments as
content, so importance is weighted by a prior derived from the page's own links and markup.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    get,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from rampwise.functions.columns import get_unique_column_name
from rampwise.llm.batches import as_list, make_text_udf
from rampwise.llm.page_trees import PAGE_TREE, parse_page_tree
from rampwise.operators.joins import Lookup
from rampwise.sources.scratch import materialize

# Decay factor applied, once per style of a node, to the weight of its text and children.
ATTENUATION = 0.9

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"


def extract_main_text(
    pages: DataFrame, threshold: float = 0.6, use_markup: bool = True
) -> DataFrame:
    """Replace the `html` column with the extracted main `text`. Requires a `url` column.

    A branch's text is kept if its prior-weighted importance is at least `threshold` times that of
    the site's most informative node. Entropy therefore removes nothing from a site made up of
    copies of one page, nor from the body text of a marked-up article. If `use_markup` is false,
    tag and class names are not used to detect boilerplate.

    Character references are decoded, whitespace is collapsed, and blocks are joined with spaces in
    document order. Null or empty HTML and pages with no main text produce an empty string. Pages
    with no parsable host are grouped as one site. Duplicate rows count as copies of a page, and
    text is extracted for each. Empty input produces no rows.
    """
    site_col, tree_col, stats_col, mask_col = (
        get_unique_column_name(pages, name) for name in ("site", "tree", "told", "kept")
    )
    branches = col(tree_col)["branches"]
    host = regexp_extract(lower(coalesce("url", lit(""))), _HOST, 1)
    parse_udf = make_text_udf(partial(_parse_pages, use_markup), PAGE_TREE)
    parsed_df = materialize(
        pages.withColumn(site_col, host)
        .withColumn(tree_col, parse_udf("html", site_col))
        .drop("html"),
        compression="zstd",
    )

    nodes_df = merge_trees(
        parsed_df.select(col(site_col).alias("site"), inline(branches))
    )
    # Pages with identical branches look up the same nodes of the site's style tree.
    layout_key = xxhash64(branches["node"])
    layout_nodes_df = (
        parsed_df.groupBy(layout_key.alias("layout"), branches["node"].alias("nodes"))
        .agg(count("*").alias("pages"))
        .select("layout", "pages", posexplode("nodes").alias("place", "node"))
    )
    node_stats = struct(
        "place", "merged.styles", "merged.presentation", "merged.content"
    )
    layout_stats_df = (
        Lookup.of(nodes_df, ["node"], demand="pages")
        .attach(layout_nodes_df, "merged", "node")
        .groupBy("layout", "pages")
        .agg(sort_array(collect_list(node_stats)).alias("figures"))
    )
    enriched_df = Lookup.of(layout_stats_df, ["layout"], demand="pages").attach(
        parsed_df, stats_col, layout_key
    )

    def compute_keep_masks(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [
                _select_content_nodes(threshold, *page)
                for page in zip(*map(as_list, columns))
            ],
            pa.list_(pa.bool_()),
        )

    keep_mask = arrow_udf(compute_keep_masks, "array<boolean>")(
        *(branches[name] for name in ("parent", "trust", "in_article")),
        transform(branches["features"], lambda features: size(features) > 0),
        *(
            col(stats_col)["figures"][name]
            for name in ("styles", "presentation", "content")
        ),
    )
    blocks = F.filter(
        col(tree_col)["blocks"], lambda block: get(mask_col, block["branch"])
    )
    text = concat_ws(" ", blocks["text"])
    pruned_df = enriched_df.withColumn(mask_col, keep_mask).withColumn("text", text)
    return pruned_df.drop(site_col, tree_col, stats_col, mask_col)


def merge_trees(branches: DataFrame) -> DataFrame:
    """Build the style tree of every site from one row per `site` and page branch.

    Each `node` has a count of the `pages` containing it, a count of its `styles`, and two
    importance scores in [0, 1]. Entropies use the node's page count as the logarithm base.
    `presentation` is the entropy of its styles. `content` is one minus the length-weighted mean
    entropy of its distinct blocks across pages, normalized by the score of the site's node with
    the most unique text.
    """
    weighted_chars = expr(
        "trust * aggregate(features, 0L, (total, block) -> total + block.chars)"
    )
    style_stats_df = (
        branches.groupBy("site", "node", "style")
        .agg(count("*").alias("n"), F.sum(weighted_chars).alias("prose"))
        .groupBy("site", "node")
        .agg(
            F.sum("n").alias("pages"),
            count("*").alias("styles"),
            F.sum("prose").alias("prose"),
            expr("sum(n * ln(n)) / sum(n) AS sameness"),
        )
    )
    block_stats_df = (
        branches.select("node", inline("features"))
        .groupBy("node", "digest", "chars")
        .count()
        .groupBy("node")
        .agg(expr("sum(chars * ln(count)) / sum(chars) AS spread"))
    )
    nodes_df = materialize(
        style_stats_df.join(block_stats_df, "node", "left").withColumns(
            {
                "presentation": expr(
                    "IF(pages = 1, 1D, round(1 - sameness / ln(pages), 9))"
                ),
                "content": expr("IF(pages = 1, 1D, round(1 - spread / ln(pages), 9))"),
            }
        )
    )
    # Smooth the score: with few pages, repetition is weak evidence that long text is boilerplate.
    information_sql = "round(prose * (content + pow(pages, -2)), 3)"
    site_stats_df = nodes_df.groupBy("site").agg(
        expr(f"max_by(content, struct({information_sql}, content)) AS content"),
        count("*").alias("nodes"),
    )
    normalized_content_sql = (
        "IF(best.content > 0, least(coalesce(content, 0D) / best.content, 1D), 1D)"
    )
    return (
        Lookup.of(site_stats_df, ["site"], demand="nodes")
        .attach(nodes_df, "best", "site")
        .selectExpr(
            "node",
            "pages",
            "styles",
            "presentation",
            f"{normalized_content_sql} AS content",
        )
    )


def _parse_pages(use_markup: bool, html: pa.Array, sites: pa.Array) -> pa.Array:
    pages = zip(as_list(html), as_list(sites))
    return pa.array(
        [parse_page_tree(page, site, use_markup) for page, site in pages], PAGE_TREE
    )


def _select_content_nodes(
    threshold,
    parents,
    priors,
    in_article,
    has_text,
    style_counts,
    presentation,
    content,
) -> list[bool]:
    """Return a mask of the branches whose own blocks are kept. Lists have one entry per branch.

    Composite importance is computed bottom-up, blending a branch's presentation score with the mean
    importance of its text and children. This keeps a static heading together with its section.
    """
    child_scores = [[] for _ in parents]
    keep_mask = [False] * len(parents)
    for branch in reversed(range(len(parents))):
        scores = child_scores[branch] + [content[branch]] * int(has_text[branch])
        if not scores:
            continue
        damping = ATTENUATION ** style_counts[branch]
        composite = (1 - damping) * presentation[branch] + damping * sum(scores) / len(
            scores
        )
        importance = 1 if in_article[branch] else max(composite, content[branch])
        keep_mask[branch] = bool(priors[branch] * importance >= threshold)
        if branch:
            child_scores[parents[branch]].append(priors[branch] * composite)
    return keep_mask
