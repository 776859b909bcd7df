"""Jobs: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` is the folder holding the landed tables (``crm_account.parquet``
...).  Jobs that write tables write under the session's checkpoint folder
(``spark.checkpoint.dir``), in a fresh folder per run.  Every job returns a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.operators import audit as aud
from concord.operators import vocabulary as vocab
from concord.plans import aliases, coverage
from concord.plans import company_rules as own
from concord.plans import entities as ent
from concord.plans import inference as inf
from concord.plans import profiles as pf
from concord.plans import proposals
from concord.plans import reconcile as rc
from concord.plans import rules, synonyms, timelines
from concord.plans.catalog import CATALOG, Rule
from concord.plans.specs import fold_submissions
from concord.sources.snapshot import load_snapshots
from concord.session import checkpoint_root, configure, new_folder, run_folder
from concord.sources.catalog import SOURCE_TABLES, landed_parts, load_sources, load_table
from concord.sources.stores import ViolationStore, reread


def _src(spark: SparkSession, source_dir: str):
    configure(spark)
    return load_sources(spark, source_dir)


def violation_store_path(spark: SparkSession) -> str:
    """The violation store kept under the session's checkpoint folder."""
    return f"{checkpoint_root(spark)}/concord-store/violations"


# --- catalog rules -----------------------------------------------------------

def churned_still_billed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule D1: churned CRM contacts still billed, with the latest invoice."""
    return rules.churned_still_billed(_src(spark, source_dir))


def trial_but_paid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule D2: CRM trials whose active subscription has a paid invoice."""
    return rules.trial_but_paid(_src(spark, source_dir))


def identity_fracture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule D3: one person under two addresses of one domain in CRM and marketing."""
    return rules.identity_fracture(_src(spark, source_dir))


def refunded_still_marketed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule D4: refunded customers still in an onboarding or trial sequence."""
    return rules.refunded_still_marketed(_src(spark, source_dir))


def orphan_by_marker(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule D5: billing customers whose marketing contact carries marker D005."""
    return rules.orphan_by_marker(_src(spark, source_dir))


def orphan_by_absence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing customers with a .example.com email that no CRM contact carries."""
    return rules.orphan_by_absence(_src(spark, source_dir))


def trial_with_active_subscription(spark: SparkSession, source_dir: str) -> DataFrame:
    """Looser trial check listing every invoice of the active subscription."""
    return rules.trial_with_active_subscription(_src(spark, source_dir))


def orphan_alias_aware(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphans by absence, minus people the CRM holds under another address."""
    return rules.orphan_alias_aware(_src(spark, source_dir))


def sequence_status_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Marketing sequences that contradict the customer's billing state."""
    return rules.sequence_status_mismatch(_src(spark, source_dir))


def sql_rule(spark: SparkSession, source_dir: str, sql: str = own.ORPHANS_SQL) -> DataFrame:
    """Run a user-written Spark SQL rule over the source tables (default: billing customers unknown to the CRM)."""
    return rules.sql_rule(spark, _src(spark, source_dir), sql)


def company_rules_run(spark: SparkSession, source_dir: str, own_rules: Sequence[Rule] = own.EXAMPLE_RULES,
                      company_id: str = "demo") -> DataFrame:
    """Every violation of the catalog rules and a company's own rules, in one envelope.

    Also writes a summary with one row per rule and stores the violations, so
    that actions drafted for any of them can be approved.
    """
    folder = run_folder(spark, "company-rules")
    catalog = (*CATALOG, *own_rules)
    env = reread(spark, rc.reconcile(spark, _src(spark, source_dir), None, company_id, catalog), f"{folder}/envelope")
    rc.rule_summary(spark, env, catalog=catalog).write.parquet(f"{folder}/summary")
    ViolationStore(spark, violation_store_path(spark)).write_run(env)
    return env


# --- envelope, fingerprints, reports -----------------------------------------

def violation_fingerprint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evidence text and 16-hex id of every catalog rule row."""
    return rc.fingerprints(_src(spark, source_dir))


def monetary_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """EUR at stake per catalog violation row."""
    return rc.monetary_impact(rc.reconcile(spark, _src(spark, source_dir)))


def _materialized_envelope(spark: SparkSession, source_dir: str, job: str, rule_ids=None,
                           company_id: str = "demo") -> DataFrame:
    """The envelope, written once to this run's folder."""
    envelope = rc.reconcile(spark, _src(spark, source_dir), rule_ids, company_id)
    return reread(spark, envelope, f"{run_folder(spark, job)}/envelope")


def reconcile_all_rules(spark: SparkSession, source_dir: str, rule_ids=None, company_id: str = "demo") -> DataFrame:
    """Main entry: every violation of the selected rules in one envelope.

    The envelope is written once, stored by company and id in the violation
    store, and returned as read back.
    """
    env = _materialized_envelope(spark, source_dir, "reconcile", rule_ids, company_id)
    ViolationStore(spark, violation_store_path(spark)).write_run(env)
    return env


def customer_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations by rule and money at stake per billing customer."""
    src = _src(spark, source_dir)
    return rc.customer_exposure(rc.reconcile(spark, src), src)


def rule_summary(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """Per catalog rule: name, severity, full count and sampled count."""
    env = rc.reconcile(spark, _src(spark, source_dir))
    return rc.rule_summary(spark, env, n).drop("position")


def report_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline totals: all violations and the number of rules run."""
    env = rc.reconcile(spark, _src(spark, source_dir))
    return rc.report_totals(rc.rule_summary(spark, env))


def sample_per_rule(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """The first n distinct violations of each rule by id."""
    env = rc.reconcile(spark, _src(spark, source_dir))
    return rc.sample_per_rule(env, n).select("rule_id", "violation_id", "evidence_json", "sample_rank")


def preview_rows(spark: SparkSession, source_dir: str, max_rows: int = 50) -> DataFrame:
    """Capped preview of each rule's violations, ordered by id."""
    env = rc.reconcile(spark, _src(spark, source_dir))
    return rc.sample_per_rule(env, max_rows, "preview_rank").select("rule_id", "violation_id", "evidence_json",
                                                                    "preview_rank")


def draft_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One drafted action per violation and template."""
    env = rc.reconcile(spark, _src(spark, source_dir))
    return rc.draft_actions(env).drop("description")


def render_action_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview text of every drafted action."""
    env = rc.reconcile(spark, _src(spark, source_dir))
    return rc.draft_actions(env).select("violation_id", "action_idx", "description")


def impact_by_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money at stake per catalog rule."""
    return rc.impact_by_rule(spark, rc.reconcile(spark, _src(spark, source_dir)))


def reconcile_report_run(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """The reconcile report: one entry per rule with counts and sampled violations.

    Writes the report as JSON (one document per rule) and the flat summary as
    Parquet beside it, then returns the report as read back.
    """
    folder = run_folder(spark, "report")
    env = reread(spark, rc.reconcile(spark, _src(spark, source_dir)), f"{folder}/envelope")
    report = rc.nested_report(spark, env, n)
    report.coalesce(1).write.json(f"{folder}/report")
    rc.rule_summary(spark, env, n).write.parquet(f"{folder}/summary")
    back = spark.read.schema(report.schema).json(f"{folder}/report")
    return back.orderBy("position")


# --- entity views -------------------------------------------------------------

def current_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version rows of the subscription history."""
    return ent.current_subscriptions(_src(spark, source_dir))


def latest_invoice_per_subscription(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest invoice of each subscription with its invoice count."""
    return ent.latest_invoice_per_subscription(_src(spark, source_dir))


def latest_paid_invoice_per_subscription(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest paid invoice of each subscription."""
    return ent.latest_paid_invoice_per_subscription(_src(spark, source_dir))


def paid_invoice_count_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid invoice count and total per billing customer."""
    return ent.paid_invoice_count_per_customer(_src(spark, source_dir))


def email_link_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM contact to billing customer links by email."""
    return ent.email_link_pairs(_src(spark, source_dir))


def contacts_without_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM contacts no billing customer matches by email."""
    return ent.contacts_without_billing(_src(spark, source_dir))


def match_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-system matching keys of CRM and marketing contacts."""
    return ent.match_keys(_src(spark, source_dir))


def marker_listing(spark: SparkSession, source_dir: str, prefix: str = "D") -> DataFrame:
    """Marketing contacts carrying a planted-fault marker, in marker order."""
    return ent.marker_listing(_src(spark, source_dir), prefix)


def entity_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Customer entity across the three systems."""
    return ent.entity_view(_src(spark, source_dir))


def entity_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The records of all mapped entities across the three systems."""
    return ent.entity_records(_src(spark, source_dir))


def lifecycle_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """People and paid money by what the three systems say about them."""
    return timelines.lifecycle_agreement(_src(spark, source_dir), load_table(spark, source_dir, "status_vocabulary"))


def customer_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dated billing events, in order, of every customer that a violation concerns."""
    src = _src(spark, source_dir)
    folder = run_folder(spark, "timeline")
    customers = reread(spark, timelines.customers_concerned(rc.reconcile(spark, src), src), f"{folder}/customers")
    events = reread(spark, timelines.billing_events(customers, src), f"{folder}/events")
    return timelines.number_events(events).select("customer_id", "event_no", "event_at", "kind", "record_id", "status",
                                                  "amount_cents", "rule_ids")


def identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """People resolved across the three systems by shared emails and identity fractures."""
    src = _src(spark, source_dir)
    folder = run_folder(spark, "clusters")
    return reread(spark, ent.identity_clusters(spark, src, f"{folder}/rounds"), f"{folder}/clusters")


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per billing customer with what all three systems say."""
    return ent.customer_360(_src(spark, source_dir))


def billing_under_alias(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM contacts billed under another email, and the rules that they break unnoticed because of it."""
    src = _src(spark, source_dir)
    return aliases.billing_under_alias(src, reread(spark, aliases.alias_links(src), f"{run_folder(spark, 'aliases')}/links"))


# --- how good the findings are ----------------------------------------------------

def planted_fault_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many people with each planted fault every rule flags; also writes those whom its own rule misses."""
    src = _src(spark, source_dir)
    folder = run_folder(spark, "planted-faults")
    people = reread(spark, coverage.marked_people(src), f"{folder}/people")
    flagged = reread(spark, coverage.flagged_people(rc.reconcile(spark, src)), f"{folder}/flagged")
    coverage.missed_people(people, flagged).write.parquet(f"{folder}/missed")
    return coverage.planted_fault_check(spark, people, flagged)


def violation_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """When the records behind each violation last landed."""
    src = _src(spark, source_dir)
    folder = run_folder(spark, "freshness")
    env = reread(spark, rc.reconcile(spark, src), f"{folder}/envelope")
    return coverage.violation_freshness(reread(spark, coverage.violation_records(env, src), f"{folder}/records"), src)


# --- vocabulary ---------------------------------------------------------------

def propose_synonyms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status labels of different systems that the same people carry, and which pairs are proposed as synonyms."""
    labels = reread(spark, synonyms.labelled_people(_src(spark, source_dir)), f"{run_folder(spark, 'synonyms')}/labels")
    return synonyms.propose_synonyms(labels)


def canonicalize_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM account statuses mapped to canonical labels."""
    accounts = _src(spark, source_dir)["crm_account"].select("id", "status")
    return vocab.canonicalize(accounts, "status", load_table(spark, source_dir, "status_vocabulary"))


def extract_contact_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifecycle labels read exactly from CRM contact descriptions, and their canonical form."""
    contacts = _src(spark, source_dir)["crm_contact"].select(
        "id", vocab.contact_status_label(F.col("description")).alias("status_label"))
    return vocab.canonicalize(contacts, "status_label", load_table(spark, source_dir, "status_vocabulary"))


# --- profiling and data quality -------------------------------------------------

def profile_columns(spark: SparkSession, source_dir: str, cap: int = 50, k: int = 20) -> DataFrame:
    """Exact profile of every column of the CRM accounts and marketing contacts."""
    return pf.profile_columns(_src(spark, source_dir), {"crm_account": None, "marketing_contact": None}, cap, k)


def onboarding_profile_run(spark: SparkSession, source_dir: str, max_columns: int = 5) -> DataFrame:
    """Onboarding scan: profile up to five categorical columns per table.

    Writes the profile and, beside it, an error for each table or column that cannot be read.
    """
    configure(spark)
    folder = run_folder(spark, "onboarding")
    tables, missing = pf.readable_tables(lambda t: load_table(spark, source_dir, t))
    profile, damaged = pf.without_damaged_columns(tables, lambda found: reread(
        spark, pf.onboarding_profile(spark, found, max_columns), new_folder(folder, "profile")))
    spark.createDataFrame(missing + damaged, pf.ERROR_SCHEMA).write.parquet(f"{folder}/errors")
    return profile


def onboarding_proposal(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The proposed entity mappings of a company's tables, and all parts of the proposal.

    Parts are entities, catalog rules and vocabulary terms, with the ids by which a user accepts them.
    Also writes an error for each table or column that cannot be read.
    """
    configure(spark)
    folder = run_folder(spark, "proposal")
    tables, missing = pf.readable_tables(lambda t: load_table(spark, source_dir, t))

    def propose(found: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
        facts = proposals.column_facts(found, {t: df.columns for t, df in found.items()})
        mappings = reread(spark, proposals.propose_mappings(spark, found, facts), new_folder(folder, "mappings"))
        return mappings, reread(spark, proposals.proposal_parts(spark, found, mappings), new_folder(folder, "parts"))

    result, damaged = pf.without_damaged_columns(tables, propose)
    spark.createDataFrame(missing + damaged, pf.ERROR_SCHEMA).write.parquet(f"{folder}/errors")
    return result


def onboarding_proposal_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The proposed entity mappings of a company's tables; the whole proposal is written."""
    return onboarding_proposal(spark, source_dir)[0]


def distinct_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact row, NULL and distinct counts of every source column."""
    return pf.distinct_counts(_src(spark, source_dir))


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency table of the categorical status and type columns."""
    return pf.categorical_value_counts(_src(spark, source_dir))


def top_values(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """Most frequent raw email values per system."""
    return pf.email_top_values(_src(spark, source_dir), k)


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct counts of every source column."""
    return pf.approx_column_profile(_src(spark, source_dir))


def approx_heavy_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values holding at least one percent of a key column's rows."""
    return pf.approx_heavy_keys(spark, _src(spark, source_dir))


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed schemas compared with the declared ones."""
    configure(spark)
    return pf.schema_drift(spark, {t: [p.schema for p in landed_parts(spark, source_dir, t)] for t in SOURCE_TABLES})


def suggest_mappings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each column's fitness as entity id or email field."""
    return pf.suggest_mappings(_src(spark, source_dir))


def key_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Email-key overlap between each pair of systems."""
    return pf.key_overlap(_src(spark, source_dir))


def suggest_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label spellings grouped under their commonest form."""
    return pf.suggest_vocabulary(_src(spark, source_dir))


def email_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fitness of each system's email column as a join key."""
    return pf.email_quality(_src(spark, source_dir))


def duplicate_records_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Re-delivered rows and repeated or conflicting ids per source table."""
    return pf.duplicate_records(_src(spark, source_dir))


def history_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions with a broken current flag; their rows go to quarantine.

    Writes the quarantined rows and the validated history as two tables of
    this run and returns the list of problem subscriptions.
    """
    history = _src(spark, source_dir)["billing_subscription_history"]
    folder = run_folder(spark, "history-check")
    problems = reread(spark, pf.history_integrity(history), f"{folder}/problems")
    quarantine, validated = pf.split_history(history, problems)
    quarantine.write.parquet(f"{folder}/quarantine")
    validated.write.parquet(f"{folder}/validated")
    return problems


# --- action audit -----------------------------------------------------------------

def _audit(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return load_table(spark, source_dir, "action_audit")


def action_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """State of every logged corrective action by its newest attempt."""
    return aud.action_state(_audit(spark, source_dir))


def approval_history(spark: SparkSession, source_dir: str, company_id: str = "northbeam") -> DataFrame:
    """Approval attempts of one company's violations, oldest first."""
    return aud.approval_history(_audit(spark, source_dir), company_id)


def action_outcome_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Success and failure counts per company, target system and action type."""
    return aud.outcome_summary(_audit(spark, source_dir))


def retry_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logged actions that failed and never succeeded."""
    return aud.retry_queue(_audit(spark, source_dir))


def spec_upsert_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fold submitted tenant configurations into a new snapshot of the versioned spec table."""
    configure(spark)
    specs = fold_submissions(load_table(spark, source_dir, "spec_submissions"))
    return reread(spark, specs, f"{run_folder(spark, 'specs')}/specs")


# --- explanations -------------------------------------------------------------------

def build_prompts(spark: SparkSession, source_dir: str, company_id: str = "demo", n: int = 3) -> DataFrame:
    """One model prompt per sampled violation."""
    env = rc.reconcile(spark, _src(spark, source_dir), company_id=company_id)
    sampled = reread(spark, rc.sample_per_rule(env, n), f"{run_folder(spark, 'prompts')}/sampled")
    prompts = inf.build_prompts(sampled, load_table(spark, source_dir, "status_vocabulary"))
    return prompts.select("company_id", "rule_id", "violation_id", "prompt")


def parse_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Structured explanations read out of raw model replies; failures flagged."""
    configure(spark)
    parsed = inf.parse_responses(load_table(spark, source_dir, "reasoning_responses"))
    return parsed.select("response_id", "parsed_ok", "explanation", "likely_cause", "impact_eur", "action_count")


def backfill_parameters(spark: SparkSession, source_dir: str, store: ViolationStore | None = None, company_id: str = "demo") -> DataFrame:
    """Model-drafted action parameters overridden by values resolved from the violations.

    With a ``store``, the violations named in the replies are looked up there; otherwise the rules are run.
    """
    src = _src(spark, source_dir)
    parsed = inf.parse_responses(load_table(spark, source_dir, "reasoning_responses"))
    found = store.lookup(company_id, parsed) if store else rc.reconcile(spark, src)
    return inf.backfill_parameters(parsed, rc.draft_actions(found))


def explain_violations_run(spark: SparkSession, source_dir: str, model=None, company_id: str = "demo",
                           n: int = 3) -> DataFrame:
    """Explain sampled violations: prompt, reply (``model`` or the catalog templates), parse, attach.

    Replies are written before they are parsed.  Returns one row per sampled
    violation with the explanation, cause, impact estimate and the actions
    whose parameters were backfilled from the violation.
    """
    src = _src(spark, source_dir)
    folder = run_folder(spark, "explain")
    env = reread(spark, rc.reconcile(spark, src, company_id=company_id), f"{folder}/envelope")
    sampled = reread(spark, rc.sample_per_rule(env, n), f"{folder}/sampled")
    prompts = inf.build_prompts(sampled, load_table(spark, source_dir, "status_vocabulary"))
    replies = (inf.template_replies(prompts, sampled).withColumn("model_error", F.lit(None).cast("string"))
               if model is None else inf.model_replies(prompts, model))
    replies = reread(spark, replies.withColumn("response_id", F.concat_ws(":", "company_id", "rule_id",
                                                                          "violation_id")), f"{folder}/replies")
    parsed = inf.parse_responses(replies)
    actions = (inf.backfill_parameters(parsed, rc.draft_actions(sampled))
               .groupBy("response_id")
               .agg(F.array_sort(F.collect_list(F.struct("action_pos", "action_type", "parameters_json",
                                                         "backfilled"))).alias("checked_actions")))
    return (parsed.drop("actions").join(actions, "response_id", "left")
            .select("company_id", "rule_id", "violation_id", "parsed_ok", "explanation", "likely_cause",
                    "impact_eur", "action_count", "checked_actions", "model_error"))


def source_snapshot_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the landings with declared types, drop re-delivered rows, write one snapshot per table.

    A load that was stopped goes on where it was if given the same ``out_dir``; by default each load has its own.
    """
    configure(spark)
    return load_snapshots(spark, source_dir, out_dir or f"{run_folder(spark, 'snapshots')}/snapshots")
