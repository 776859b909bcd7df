"""Cross-system reconciliation on Spark.

The package compares what a CRM, a billing system and a marketing system say
about the same customers, finds where they disagree, prices and explains each
finding, drafts corrections, applies approved corrections to table snapshots
and keeps an audit log.  Every step is a DataFrame transformation, so the same
code runs on a laptop and on a cluster.

Layout:

- ``sources``: reading landed tables, snapshots and the stores the workflow keeps.
- ``functions``: column expressions (match keys, canonical evidence text,
  fingerprints, templates, model-reply parsing).
- ``operators``: reusable table operators (latest-per-key, email joins,
  profiling, audit folding, connected components, snapshot corrections).
- ``plans``: the rule catalog and the jobs built from it (reconcile, report,
  onboarding, approvals, inference).
- ``streaming``: Structured Streaming versions of the stateful jobs.
- ``jobs``: one function per job, taking ``(spark, source_dir)``.
"""

__all__ = ["jobs"]
