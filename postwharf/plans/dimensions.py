"""Load the four dimensions. Every load is idempotent and writes only the hourly partitions that change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when, xxhash64

from postwharf.operators.dimensions import (
    AUTHOR_HOUR,
    best_snapshots,
    current_authors,
    current_posts,
)
from postwharf.operators.joins import semi_join, anti_join
from postwharf.operators.merging import MergePlan, append_missing
from postwharf.operators.pages import attachments, extract_tagged_places
from postwharf.plans.layout import (
    AUTHOR_DIM,
    MEDIA_DIM,
    PLACE_DIM,
    POST_DIM,
    POST_HOURS,
    POST_MERGES,
)
from postwharf.sources.inputs import (
    SEARCH_PAGES,
    STAGED_POSTS,
    STORED_AUTHORS,
    STORED_POSTS,
)
from postwharf.sources.journal import Journal
from postwharf.sources.scratch import ScratchSpace
from postwharf.sources.tables import Warehouse, run_concurrently

__all__ = ["author_dim_upsert", "media_dim_load", "place_dim_load", "post_dim_upsert"]


def prepare_post_merge(
    warehouse: Warehouse, incoming: DataFrame, scratch: ScratchSpace
) -> MergePlan:
    """Plan the upsert of ``incoming`` posts into the post dimension: which rows to write and which to replace.

    ``incoming`` has one version per post and is read several times, so it should be materialized.

    Versions of a post may have different timestamps, so the existing version is located through a narrow id-to-hour
    index, without listing the dimension's files. The first merge with any changes builds that index. The index
    tolerates extra hours that do not contain the post, so it is updated here, before the dimension is written.
    """
    posts = warehouse.table(POST_DIM)
    index = Journal(warehouse, POST_HOURS)
    key = POST_HOURS.key.names
    batch = index.next_batch()
    has_index = not index.is_new()
    if has_index:
        post_hours = scratch.keep(index.look_up(batch, incoming, ["tweet_id"]))
        existing = semi_join(
            posts.read(posts.partitions_of(post_hours)), post_hours, ["tweet_id"]
        )
    else:
        post_hours = posts.read()
        existing = semi_join(post_hours, incoming, ["tweet_id"])
    merge = MergePlan(posts, ["tweet_id"], existing, incoming, current_posts, scratch)
    if merge.partitions:
        added = merge.changes.filter("gain > 0").select(*key)
        index.record(
            batch,
            (
                anti_join(added, post_hours, key)
                if has_index
                else added.union(post_hours.select(*key))
            ),
        )
    return merge


def prepare_author_merge(
    warehouse: Warehouse, incoming: DataFrame, scratch: ScratchSpace
) -> MergePlan:
    """Plan the upsert of ``incoming`` snapshots into the author dimension: which rows to write and which to replace.

    ``incoming`` has one snapshot per author and hour and is read several times, so it should be materialized.
    """
    authors = warehouse.table(AUTHOR_DIM)
    existing = semi_join(
        authors.read(authors.partitions_of(incoming)), incoming, AUTHOR_HOUR
    )
    return MergePlan(authors, AUTHOR_HOUR, existing, incoming, best_snapshots, scratch)


def replace_posts(warehouse: Warehouse, records: DataFrame) -> None:
    """Overwrite the post dimension from ``records``, first updating the id-to-hour index if a merge has built one."""
    posts = current_posts(records)
    if (
        warehouse.has(POST_HOURS.name)
        and not (index := Journal(warehouse, POST_HOURS)).is_new()
    ):
        index.record(index.next_batch(), posts)
    warehouse.table(POST_DIM).replace(posts)


def author_dim_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert staged profiles into the author dimension, keeping the best snapshot per author and hour.

    A new dimension is seeded from the stored authors. Existing authors get a row for each new hour, so that all of
    their posts have a profile to join to.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    authors = warehouse.table(AUTHOR_DIM)
    staged = STAGED_POSTS.read(spark, data_dir)
    seed_rows = best_snapshots(STORED_AUTHORS.read(spark, data_dir))
    with ScratchSpace(spark) as scratch:
        incoming, _ = run_concurrently(
            spark,
            lambda: scratch.keep(current_authors(staged)),
            lambda: authors.start_from(seed_rows),
        )
        prepare_author_merge(warehouse, incoming, scratch).apply()
    return authors.read()


def post_dim_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert staged posts into the post dimension, keeping each post's version with the highest counters.

    ``merge_action`` indicates whether this load inserted, updated or kept the row. Actions are persisted under a hash
    of the staged rows before they are applied, so a rerun or retry reports the actions of the first attempt.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    posts = warehouse.table(POST_DIM)
    actions = warehouse.table(POST_MERGES)
    staged = STAGED_POSTS.read(spark, data_dir)
    digest = staged.agg(xxhash64(F.sum(xxhash64("*").cast("decimal(38, 0)"))))
    seed_rows = current_posts(STORED_POSTS.read(spark, data_dir))
    with ScratchSpace(spark) as scratch:
        (load,), incoming, _ = run_concurrently(
            spark,
            digest.first,
            lambda: scratch.keep(current_posts(staged)),
            lambda: posts.start_from(seed_rows),
        )
        merge = prepare_post_merge(warehouse, incoming, scratch)
        if merge.partitions and not actions.read([(load,)]).inputFiles():
            action = (
                when(F.min("gain") < 0, "updated")
                .otherwise("inserted")
                .alias("merge_action")
            )
            post_actions = merge.changes.groupBy("tweet_id").agg(action)
            actions.replace_partitions(
                post_actions.withColumn("load", lit(load)), [(load,)]
            )
        merge.apply()
    return (
        posts.read()
        .join(actions.read([(load,)]).drop("load"), "tweet_id", "left")
        .fillna("kept", "merge_action")
    )


def place_dim_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the place dimension with one row per distinct place version and hour in which a post was tagged with it.

    Places are looked up only in the post's own page; a post whose page omits the place produces no row.
    """
    places = (warehouse or Warehouse.fresh(spark)).table(PLACE_DIM)
    append_missing(places, extract_tagged_places(SEARCH_PAGES.read(spark, data_dir)))
    return places.read()


def media_dim_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the media dimension with one row per post and distinct attachment.

    An attachment with no metadata in its page is kept, with a null type and url.
    """
    media = (warehouse or Warehouse.fresh(spark)).table(MEDIA_DIM)
    append_missing(media, attachments(SEARCH_PAGES.read(spark, data_dir)))
    return media.read()
