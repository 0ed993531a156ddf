"""Patient registrations that belong to the same person.

Two registrations link when their e-mails match (case-insensitively, neither blank
nor 'unknown'), or when their phone digits match and their last names match
(case-insensitively, not 'Unknown'). People are the connected groups of
patient ids under these links, across any number of steps.

Links are built as stars: every member of a shared e-mail or phone group
is linked to the group's smallest id, never to every other member, so a
contact shared by a third of all rows costs as many edges as members.
Components are then found with the large-star / small-star algorithm,
which contracts every component into a star around its smallest id in a
number of rounds logarithmic in the component size. The edge set is
checkpointed to the shared checkpoint folder every round, cutting lineage
so a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.cleansing import SILVER_CTES
from carelake.operators.frames import join_per_key
from carelake.session import shared_root

log = logging.getLogger(__name__)


def _star_edges(nodes: DataFrame, key: F.Column, keep: F.Column) -> DataFrame:
    keyed = nodes.where(keep).select("patient_id", key.alias("k"))
    hubs = keyed.groupBy("k").agg(F.min("patient_id").alias("hub"))
    return (join_per_key(keyed, hubs, ["k"])
            .where(F.col("patient_id") != F.col("hub"))
            .select(F.col("patient_id").alias("src"), F.col("hub").alias("dst")))


def identity_links(patients: DataFrame) -> DataFrame:
    """Undirected links (src, dst) between patient ids, as stars per shared contact."""
    email = F.lower(F.col("email"))
    phone = F.regexp_replace(F.coalesce(F.col("contact_number"), F.lit("")), r"[^0-9]", "")
    surname = F.lower(F.col("last_name"))
    rows = patients.select("patient_id", "email", "contact_number", "last_name")
    by_email = _star_edges(rows, email, F.col("email").isNotNull() & ~email.isin("", "unknown"))
    by_phone = _star_edges(
        rows, F.concat_ws("\u0001", phone, surname),
        (phone != F.lit("")) & F.col("last_name").isNotNull() & (F.col("last_name") != F.lit("Unknown")))
    edges = by_email.unionByName(by_phone).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def _normalised(edges: DataFrame) -> DataFrame:
    """Undirected edges as (u, v) with u > v, each once."""
    return (edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
            .where(F.col("u") != F.col("v")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest id around that node."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    local_min = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    larger = edges.select(F.col("u").alias("w"), F.col("v").alias("u"))
    return (join_per_key(larger, local_min, ["u"])
            .select(F.col("w").alias("u"), F.col("m").alias("v"))
            .where(F.col("u") != F.col("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    members = (join_per_key(edges, smallest, ["u"]).select(F.col("v").alias("u"), F.col("m").alias("v"))
               .unionByName(smallest.select("u", F.col("m").alias("v"))))
    return members.where(F.col("u") != F.col("v")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(id, label): the smallest id of each node's connected component.

    ``nodes`` has one column ``id``; ``edges`` has ``src`` and ``dst``.
    Alternates the large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014) until the edge set
    stops changing; each step is a grouped minimum and one join, and the
    edge set never grows beyond the input's size. At the fixed point every
    component is a star around its smallest id. The edge set is checkpointed
    each round; ids without links are their own component and are added at
    the end. ``max_rounds`` only guards against a runaway job and raises.
    """
    shared_root(nodes.sparkSession)
    current = _normalised(edges).checkpoint(eager=True)
    rounds = 0
    while True:
        rounds += 1
        stepped = _small_star(_large_star(current)).checkpoint(eager=True)
        diff = (stepped.withColumn("new", F.lit(True))
                .join(current.withColumn("old", F.lit(True)), ["u", "v"], "full_outer")
                .where(F.col("new").isNull() | F.col("old").isNull())
                .limit(1).count())
        current = stepped
        log.info("identity links round %d: %s", rounds, "converged" if diff == 0 else "changed")
        if diff == 0:
            break
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    labels = current.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("label"))
    return (nodes.join(labels, "id", "left")
            .select("id", F.least(F.coalesce(F.col("label"), F.col("id")), F.col("id")).alias("label")))


def patient_identity_clusters(patients: DataFrame) -> DataFrame:
    """One row per distinct patient id: its cluster (smallest id) and cluster size."""
    nodes = patients.where(F.col("patient_id").isNotNull()).select(F.col("patient_id").alias("id")).distinct()
    edges = identity_links(patients)
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (join_per_key(labels, sizes, ["label"])
            .select(F.col("id").alias("patient_id"), F.col("label").alias("cluster_id"),
                    F.col("cluster_size").cast("bigint")))


# -- equivalent SQL ---------------------------------------------------------------
# Connected components by exhaustive reachability (every node walks to every
# node of its component): quadratic per component, fine as a check on small
# tables, which is exactly why the DataFrame version propagates labels instead.

PATIENT_IDENTITY_CLUSTERS_SQL = SILVER_CTES.replace("WITH ", "WITH RECURSIVE ", 1) + r""",
keyed AS (
  SELECT patient_id, 'e' || lower(email) AS k FROM silver_patients
  WHERE email IS NOT NULL AND lower(email) NOT IN ('', 'unknown')
  UNION ALL
  SELECT patient_id, 'p' || regexp_replace(coalesce(contact_number, ''), '[^0-9]', '', 'g')
         || chr(1) || lower(last_name) FROM silver_patients
  WHERE regexp_replace(coalesce(contact_number, ''), '[^0-9]', '', 'g') <> ''
    AND last_name IS NOT NULL AND last_name <> 'Unknown'),
edges AS (SELECT DISTINCT a.patient_id AS src, b.patient_id AS dst
          FROM keyed a JOIN keyed b ON a.k = b.k WHERE a.patient_id <> b.patient_id),
walk(id, label) AS (
  SELECT DISTINCT patient_id, patient_id FROM silver_patients WHERE patient_id IS NOT NULL
  UNION
  SELECT e.dst, w.label FROM walk w JOIN edges e ON w.id = e.src)
SELECT id AS patient_id, min(label) AS cluster_id, CAST(count(DISTINCT label) AS BIGINT) AS cluster_size
FROM walk GROUP BY id"""
