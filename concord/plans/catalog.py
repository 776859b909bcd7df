"""The built-in rule catalog: five rules with their metadata and action templates.

Action descriptions and explanations are filled from the violation's columns
by ``concord.functions.templates``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.plans import rules

SEVERITIES = ("critical", "high", "medium", "low")

# Executors exist for these (target system, action type) pairs only; every
# other drafted action is recorded as unsupported when approved.
SUPPORTED_ACTIONS = (
    ("stripe", "cancel_subscription"),
    ("salesforce", "update_account_status"),
    ("hubspot", "remove_from_sequence"),
)


@dataclass(frozen=True)
class ActionTemplate:
    """One corrective action drafted for every violation of a rule."""

    target_system: str
    action_type: str
    parameters: Mapping[str, str]
    description: str


@dataclass(frozen=True)
class Rule:
    """A catalog rule.

    ``build`` returns the evidence columns and, for priced rules, an
    ``impact_cents`` column; ``columns`` lists the evidence columns only, and
    is empty where all that ``build`` returns is evidence.
    ``tables`` names the sources the rule reads.  ``person`` names the evidence
    columns that say whom a violation is about: an email, or first name, last name and email.
    ``suspects`` finds the contacts from which the rule starts, with ``_ek``, the key of their
    email: nobody else can have its violations. Without it, anybody can.
    ``billed`` finds, for a rule that reads invoices, whose it reads: those of each
    ``stripe_subscription_id``, or of each ``stripe_customer_id`` if there is no such column.
    """

    id: str
    name: str
    severity: str
    description: str
    columns: tuple[str, ...]
    build: Callable[[Mapping[str, DataFrame]], DataFrame]
    explanation: str
    actions: tuple[ActionTemplate, ...] = field(default_factory=tuple)
    tables: tuple[str, ...] = ()
    person: tuple[str, ...] = ()
    suspects: Callable[[Mapping[str, DataFrame]], DataFrame] | None = None
    billed: Callable[[Mapping[str, DataFrame]], DataFrame] | None = None


def _priced(build, impact_column):
    def run(src):
        df = build(src)
        if impact_column is None:
            return df.withColumn("impact_cents", F.lit(None).cast("bigint"))
        return df.withColumn("impact_cents", F.col(impact_column).cast("bigint"))
    return run


def _marker_priced(src):
    df = rules.orphan_by_marker_priced(src)
    return df.withColumn("impact_cents", F.col("paid_total_cents").cast("bigint")).drop("paid_total_cents")


CATALOG: tuple[Rule, ...] = (
    Rule(
        id="D1",
        name="Active Stripe subscription with Churned Salesforce account",
        severity="critical",
        description=("The CRM calls the contact churned while a current subscription of the same email is still "
                     "active, on trial or past due."),
        columns=tuple(rules.CHURNED_COLUMNS),
        build=_priced(rules.churned_still_billed, "recent_invoice_total_cents"),
        explanation=("{contact_email} of {account_name} is listed as churned in Salesforce, yet Stripe subscription "
                     "{stripe_subscription_id} is '{stripe_subscription_status}' and goes on billing. Probably the "
                     "cancellation was recorded in one system only."),
        actions=(
            ActionTemplate("stripe", "cancel_subscription", {"subscription_id": "stripe_subscription_id"},
                           "Cancel Stripe subscription {stripe_subscription_id}"),
            ActionTemplate("salesforce", "update_account_status",
                           {"account_id": "salesforce_account_id", "new_status": "Churned"},
                           "Confirm Salesforce Account {account_name} status = Churned"),
            ActionTemplate("hubspot", "remove_from_sequence",
                           {"email": "contact_email", "sequence": "Engaged Trial"},
                           "Remove {contact_email} from HubSpot 'Engaged Trial' sequence"),
        ),
        tables=("crm_account", "crm_contact", "billing_customer", "billing_subscription_history",
                "billing_invoice"),
        person=("contact_email",),
        suspects=rules.churned_contacts,
        billed=rules.churned_subscriptions,
    ),
    Rule(
        id="D2",
        name="Trial in Salesforce but paid invoice in Stripe",
        severity="high",
        description=("The CRM calls the contact a trial although an active subscription of the same email has a paid "
                     "invoice."),
        columns=tuple(rules.TRIAL_PAID_COLUMNS),
        build=_priced(rules.trial_but_paid, "last_paid_invoice_total_cents"),
        explanation=("Salesforce still describes {contact_email} as a trial ('{sf_status_note}'). Stripe subscription "
                     "{stripe_subscription_id} is '{stripe_subscription_status}', and invoice {last_paid_invoice_id} "
                     "over {last_paid_invoice_total_cents} cents has been paid. Probably the first payment was not "
                     "reported back to the CRM."),
        actions=(
            ActionTemplate("salesforce", "update_contact_status",
                           {"contact_id": "salesforce_contact_id", "new_status": "Paid Annual"},
                           "Update Salesforce Contact {contact_email} status to Paid Annual"),
            ActionTemplate("salesforce", "reassign_owner_to_csm", {"contact_id": "salesforce_contact_id"},
                           "Reassign {contact_email} to Customer Success Manager"),
        ),
        tables=("crm_contact", "billing_customer", "billing_subscription_history", "billing_invoice"),
        person=("contact_email",),
        suspects=rules.trial_contacts,
        billed=rules.trial_subscriptions,
    ),
    Rule(
        id="D3",
        name="Identity fracture across Salesforce and HubSpot",
        severity="medium",
        description=("A CRM contact and a marketing contact share first name, last name and email domain but not the "
                     "address."),
        columns=tuple(rules.FRACTURE_COLUMNS),
        build=_priced(rules.identity_fracture, None),
        explanation=("{first_name} {last_name} is {sf_email} in Salesforce and {hubspot_email} in HubSpot. Probably "
                     "both records were entered by hand under different spellings of one mailbox."),
        actions=(
            ActionTemplate("hubspot", "merge_contacts",
                           {"primary_email": "sf_email", "duplicate_contact_id": "hubspot_contact_id"},
                           "Merge HubSpot contact {hubspot_email} into the canonical Salesforce email {sf_email}"),
        ),
        tables=("crm_contact", "marketing_contact"),
        person=("first_name", "last_name", "sf_email"),
    ),
    Rule(
        id="D4",
        name="Refunded in Stripe but still in active onboarding sequence",
        severity="high",
        description=("A marketing contact is in a trial or onboarding sequence although a refund to the same email has"
                     " succeeded."),
        columns=tuple(rules.REFUND_COLUMNS),
        build=_priced(rules.refunded_still_marketed, None),
        explanation=("Refund {stripe_refund_id} to {property_email} went through on {refund_created_at}, while HubSpot"
                     " keeps sending the sequence '{property_tk_current_sequence}'. Probably refunds do not end "
                     "sequences."),
        actions=(
            ActionTemplate("hubspot", "remove_from_sequence",
                           {"email": "property_email", "sequence": "property_tk_current_sequence"},
                           "Remove {property_email} from HubSpot sequence '{property_tk_current_sequence}'"),
            ActionTemplate("hubspot", "add_to_sequence",
                           {"email": "property_email", "sequence": "Recent Refunds — Win Back"},
                           "Add {property_email} to HubSpot 'Recent Refunds — Win Back' sequence"),
        ),
        tables=("marketing_contact", "billing_customer", "billing_charge", "billing_refund"),
        person=("property_email",),
        suspects=rules.sequenced_contacts,
    ),
    Rule(
        id="D5",
        name="Orphaned Stripe customer not present in Salesforce",
        severity="critical",
        description=("A billing customer's marketing contact carries the marker for customers that the CRM does not "
                     "know."),
        columns=tuple(rules.MARKER_COLUMNS),
        build=_marker_priced,
        explanation=("Stripe customer {stripe_customer_id} ({email}) has {paid_invoice_count} paid invoices, and "
                     "HubSpot marks the contact '{property_tk_seed_id}', but Salesforce was never told. Probably "
                     "creating the account failed at signup."),
        actions=(
            ActionTemplate("salesforce", "create_account_from_stripe_customer",
                           {"stripe_customer_id": "stripe_customer_id", "email": "email"},
                           "Create Salesforce Account for Stripe customer {email}"),
        ),
        tables=("billing_customer", "billing_invoice", "marketing_contact"),
        person=("email",),
        suspects=rules.marked_contacts,
        billed=rules.marked_customers,
    ),
)


@dataclass(frozen=True)
class EntityMapping:
    """Where one system keeps an entity: its table and the columns for email, status and extra fields.

    ``current`` names a flag that only current rows have set.  ``extras`` maps
    the names of extra fields to columns.
    """

    system: str
    table: str
    email: str | None = None
    status: str | None = None
    current: str | None = None
    extras: Mapping[str, str] = field(default_factory=dict)


# Prompts include the mappings of the tables a rule reads.
ENTITY_MODEL: dict[str, tuple[EntityMapping, ...]] = {
    "Customer": (
        EntityMapping("salesforce", "crm_contact", email="email", extras={
            "account_id": "account_id", "first_name": "first_name", "last_name": "last_name",
            "lifecycle_status_note": "description"}),
        EntityMapping("stripe", "billing_customer", email="email"),
        EntityMapping("hubspot", "marketing_contact", email="property_email", extras={
            "first_name": "property_firstname", "last_name": "property_lastname", "seed_id": "property_tk_seed_id",
            "current_sequence": "property_tk_current_sequence"})),
    "Account": (EntityMapping("salesforce", "crm_account", extras={
        "name": "name", "lifecycle_status_note": "description"}),),
    "Subscription": (EntityMapping("stripe", "billing_subscription_history", status="status", current="is_current",
                                   extras={"customer_id": "customer_id"}),),
    "Invoice": (EntityMapping("stripe", "billing_invoice", status="status", extras={
        "customer_id": "customer_id", "subscription_id": "subscription_id", "amount": "total"}),),
    "Charge": (EntityMapping("stripe", "billing_charge", extras={"customer_id": "customer_id"}),),
    "Refund": (EntityMapping("stripe", "billing_refund", status="status", extras={"charge_id": "charge_id"}),),
}

RULES_BY_ID: dict[str, Rule] = {r.id: r for r in CATALOG}


def select_rules(rule_ids=None, catalog=CATALOG) -> list[Rule]:
    """Catalog rules in catalog order; unknown ids are ignored, an empty list selects none."""
    if rule_ids is None:
        return list(catalog)
    wanted = set(rule_ids)
    return [r for r in catalog if r.id in wanted]
