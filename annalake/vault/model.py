"""Declarative definitions of the Data Vault's 14 hubs, 9 satellites and 14 links.

Satellites and links store business keys alongside surrogate keys. Feeds reference subscribers that are missing
from the hub, so a hub join could not always recover the business key. This also saves consumers that join.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from enum import Enum
from typing import Any

from annalake.sources.feeds import BILLING, ISSUE, MASTER, PAYMENT, TRAFFIC, Feed


@dataclass(frozen=True)
class Entity:
    """A business entity and its business key columns."""

    name: str
    columns: tuple[str, ...]

    @property
    def key(self) -> str:
        """The name of the entity's surrogate key column."""
        return f"{self.name}_key"


USER = Entity("user", ("user_id",))
SEGMENT = Entity("segment", ("legal_type",))
DISTRICT = Entity("distr", ("district",))
REGISTRATION_MONTH = Entity("reg_per", ("reg_year_month",))
BILLING_MODE = Entity("billing_mode", ("billing_mode",))
DOCUMENT = Entity("payment", PAYMENT.key)
DOCUMENT_TYPE = Entity("payment_doc_type", ("pay_doc_type",))
BILL = Entity("billing", BILLING.key)
PERIOD = Entity("billing_per", ("billing_period",))
TARIFF = Entity("tariff", ("tariff",))
SERVICE = Entity("service", ("service",))
TICKET = Entity("issue", ("issue_nkey",))
USAGE_RECORD = Entity("traffic", TRAFFIC.key)
DEVICE = Entity("device", ("device_id",))

# The grain of each feed: one live row per entity key per year.
ENTITY_BY_FEED = {
    PAYMENT: DOCUMENT,
    BILLING: BILL,
    TRAFFIC: USAGE_RECORD,
    ISSUE: TICKET,
    MASTER: USER,
}


class LoadStrategy(Enum):
    """The strategy for loading a batch into a table."""

    HUB = "register each key in the first year that holds it"
    ONCE = "store each key once and leave it open for good"
    KEY_PART = "link each new hub row to a part of its own business key"
    FIXED_TERM = "store each pair once, valid for its first year only"
    YEARLY = "start a version when a year's row differs from the open version"
    EVENTS = "start a version at every event that differs from the one before it"
    SNAPSHOT = "like YEARLY, and close the version of a key that a year lacks"
    MIRROR = "keep one version per version of the master history"


@dataclass(frozen=True, eq=False)
class VaultTable:
    """A hub (owner only), a satellite (owner and attributes) or a link (owner and partners).

    ``attributes`` maps each target column to its source column. Versions are effective from the timestamp in
    column ``starts_at``, or from the start of the batch year if that is None. With ``many_partners``, an owner
    may have several partners at once, so a new one does not supersede the others.
    """

    name: str
    feed: Feed
    rule: LoadStrategy
    owner: Entity
    partners: tuple[Entity, ...] = ()
    attributes: Mapping[str, str] = field(default_factory=dict)
    starts_at: str | None = None
    many_partners: bool = False

    @property
    def entities(self) -> tuple[Entity, ...]:
        return (self.owner, *self.partners)

    @property
    def business_columns(self) -> list[str]:
        return list(
            dict.fromkeys(
                column for entity in self.entities for column in entity.columns
            )
        )

    @property
    def identity(self) -> list[str]:
        """The key columns that identify one row or one version history."""
        return self.business_columns if self.many_partners else list(self.owner.columns)

    @property
    def tracked(self) -> list[str]:
        """The change-tracked columns; a change in any of them starts a new version."""
        return [
            *(
                column
                for column in self.business_columns
                if column not in self.identity
            ),
            *self.attributes,
        ]

    @property
    def ties(self) -> list[str]:
        """The tie-breaker columns for ordering events with the same timestamp."""
        return [*self.tracked, "load_dttm"]

    @property
    def lineage(self) -> list[str]:
        return (
            ["load_dttm", "src_name"]
            if self.rule is LoadStrategy.HUB
            else ["load_dttm"]
        )

    @property
    def source_columns(self) -> list[str]:
        """The input columns that supply the table's business keys, attributes and effective date."""
        event_time_cols = [self.starts_at] if self.starts_at else []
        return [*self.business_columns, *self.attributes.values(), *event_time_cols]

    @property
    def needs_winners(self) -> bool:
        """Whether the input must be deduplicated. Duplicates share the record key, so key-only tables accept them."""
        if self.feed is MASTER or self.rule is LoadStrategy.HUB or self.follows_records:
            return True
        return any(
            column in self.feed.columns and column not in self.feed.key
            for column in self.source_columns
        )

    @property
    def rejects_periods(self) -> bool:
        """Whether the table parses billing periods and must therefore reject unparseable ones."""
        return "billing_year" in self.attributes

    @property
    def grows_only(self) -> bool:
        """Whether the table is append-only."""
        return self.rule in (
            LoadStrategy.HUB,
            LoadStrategy.ONCE,
            LoadStrategy.KEY_PART,
            LoadStrategy.FIXED_TERM,
        )

    @property
    def follows_records(self) -> bool:
        """Whether the table has the same grain as its feed, so each key has at most one live row per year."""
        return self.owner is ENTITY_BY_FEED[self.feed]

    @property
    def cluster(self) -> tuple[str, ...]:
        """The clustering columns inherited from the feed, if any; a subset of the key."""
        return (
            self.feed.cluster
            if self.follows_records and self.feed is not MASTER
            else ()
        )

    @property
    def keys_recur(self) -> bool:
        """Whether a key can occur in multiple years. Usage record keys cannot, as they include the timestamp."""
        return self.owner is not USAGE_RECORD


def _make_hub(entity: Entity, feed: Feed) -> VaultTable:
    return VaultTable(f"hub_{entity.name}", feed, LoadStrategy.HUB, entity)


def _make_link(
    owner: Entity, partner: Entity, feed: Feed, strategy: LoadStrategy, **options: Any
) -> VaultTable:
    return VaultTable(
        f"link_{owner.name}_{partner.name}",
        feed,
        strategy,
        owner,
        (partner,),
        **options,
    )


HUB_TRAFFIC = _make_hub(USAGE_RECORD, TRAFFIC)
HUB_DEVICE = _make_hub(DEVICE, TRAFFIC)
HUB_BILLING = _make_hub(BILL, BILLING)
HUB_TARIFF = _make_hub(TARIFF, BILLING)
HUB_SERVICE = _make_hub(SERVICE, BILLING)
HUB_BILLING_PER = _make_hub(PERIOD, BILLING)
HUB_PAYMENT = _make_hub(DOCUMENT, PAYMENT)
HUB_PAYMENT_DOC_TYPE = _make_hub(DOCUMENT_TYPE, PAYMENT)
HUB_ISSUE = _make_hub(TICKET, ISSUE)
HUB_USER = _make_hub(USER, MASTER)
HUB_SEGMENT = _make_hub(SEGMENT, MASTER)
HUB_DISTR = _make_hub(DISTRICT, MASTER)
HUB_REG_PER = _make_hub(REGISTRATION_MONTH, MASTER)
HUB_BILLING_MODE = _make_hub(BILLING_MODE, MASTER)

SAT_DEVICE = VaultTable(
    "sat_device",
    TRAFFIC,
    LoadStrategy.EVENTS,
    DEVICE,
    attributes={"device_ip_addr": "device_ip_addr"},
    starts_at="timestamp_src",
)
SAT_TRAFFIC_PROP = VaultTable(
    "sat_traffic_prop",
    TRAFFIC,
    LoadStrategy.ONCE,
    USAGE_RECORD,
    attributes={"traffic_in_b": "bytes_received", "traffic_out_b": "bytes_sent"},
    starts_at="timestamp_src",
)
SAT_BILLING_PROP = VaultTable(
    "sat_billing_prop",
    BILLING,
    LoadStrategy.YEARLY,
    BILL,
    attributes={"billing_sum_rub": "amount", "billing_dttm": "created_at"},
    starts_at="created_at",
)
SAT_BILLING_PER = VaultTable(
    "sat_billing_per",
    BILLING,
    LoadStrategy.ONCE,
    PERIOD,
    attributes={
        "billing_year": "billing_year",
        "billing_year_month": "billing_year_month",
    },
)
SAT_PAYMENT_PROP = VaultTable(
    "sat_payment_prop",
    PAYMENT,
    LoadStrategy.YEARLY,
    DOCUMENT,
    attributes={"payment_sum_rub": "amount", "payment_dttm": "pay_date"},
    starts_at="pay_date",
)
SAT_USER_PROP = VaultTable(
    "sat_user_prop",
    PAYMENT,
    LoadStrategy.EVENTS,
    USER,
    attributes={"user_account": "account", "user_phone": "phone"},
    starts_at="pay_date",
)
SAT_ISSUE_PROP = VaultTable(
    "sat_issue_prop",
    ISSUE,
    LoadStrategy.YEARLY,
    TICKET,
    attributes={
        "issue_start_dttm": "start_time",
        "issue_end_dttm": "end_time",
        "issue_title": "title",
        "issue_note": "description",
    },
)
SAT_USER_MDM = VaultTable(
    "sat_user_mdm",
    MASTER,
    LoadStrategy.SNAPSHOT,
    USER,
    attributes={"user_reg_dt": "registered_at", "premial_type": "is_vip"},
)
SAT_REG_PER = VaultTable(
    "sat_reg_per",
    MASTER,
    LoadStrategy.SNAPSHOT,
    REGISTRATION_MONTH,
    attributes={"reg_year": "reg_year"},
)

# Alternative to SAT_BILLING_PER that closes a period's version once it is missing from a year's bills.
SAT_BILLING_PER_CLOSING = replace(
    SAT_BILLING_PER, name="sat_billing_per_close_missing", rule=LoadStrategy.SNAPSHOT
)

LINK_DEVICE_USER = _make_link(
    DEVICE, USER, TRAFFIC, LoadStrategy.EVENTS, starts_at="timestamp_src"
)
LINK_TRAFFIC_USER = _make_link(USAGE_RECORD, USER, TRAFFIC, LoadStrategy.ONCE)
LINK_BILLING_USER = _make_link(BILL, USER, BILLING, LoadStrategy.KEY_PART)
LINK_BILLING_PERIOD = _make_link(BILL, PERIOD, BILLING, LoadStrategy.KEY_PART)
LINK_BILLING_TARIFF = _make_link(BILL, TARIFF, BILLING, LoadStrategy.KEY_PART)
LINK_BILLING_SERVICE = _make_link(BILL, SERVICE, BILLING, LoadStrategy.KEY_PART)
LINK_USER_TARIFF = _make_link(
    USER, TARIFF, BILLING, LoadStrategy.FIXED_TERM, many_partners=True
)
LINK_USER_SERVICE = _make_link(
    USER, SERVICE, BILLING, LoadStrategy.FIXED_TERM, many_partners=True
)
LINK_PAYMENT_USER = _make_link(DOCUMENT, USER, PAYMENT, LoadStrategy.YEARLY)
LINK_PAYMENT_DOC_TYPE = _make_link(
    DOCUMENT, DOCUMENT_TYPE, PAYMENT, LoadStrategy.YEARLY
)
LINK_PAYMENT_PERIOD = _make_link(DOCUMENT, PERIOD, PAYMENT, LoadStrategy.YEARLY)
LINK_ISSUE_USER = _make_link(TICKET, USER, ISSUE, LoadStrategy.YEARLY)
LINK_ISSUE_SERVICE = _make_link(TICKET, SERVICE, ISSUE, LoadStrategy.YEARLY)
LINK_USER_PROFILE = VaultTable(
    "link_user_profile",
    MASTER,
    LoadStrategy.MIRROR,
    USER,
    partners=(SEGMENT, DISTRICT, BILLING_MODE, REGISTRATION_MONTH),
)

# Loads start in the order listed, so each group has its largest tables first.
HUBS = (
    HUB_TRAFFIC,
    HUB_DEVICE,
    HUB_BILLING,
    HUB_TARIFF,
    HUB_SERVICE,
    HUB_BILLING_PER,
    HUB_PAYMENT,
    HUB_PAYMENT_DOC_TYPE,
    HUB_ISSUE,
    HUB_USER,
    HUB_SEGMENT,
    HUB_DISTR,
    HUB_REG_PER,
    HUB_BILLING_MODE,
)
SATELLITES = (
    SAT_DEVICE,
    SAT_TRAFFIC_PROP,
    SAT_BILLING_PROP,
    SAT_BILLING_PER,
    SAT_PAYMENT_PROP,
    SAT_USER_PROP,
    SAT_ISSUE_PROP,
    SAT_USER_MDM,
    SAT_REG_PER,
)
LINKS = (
    LINK_DEVICE_USER,
    LINK_TRAFFIC_USER,
    LINK_BILLING_USER,
    LINK_BILLING_PERIOD,
    LINK_BILLING_TARIFF,
    LINK_BILLING_SERVICE,
    LINK_USER_TARIFF,
    LINK_USER_SERVICE,
    LINK_PAYMENT_USER,
    LINK_PAYMENT_DOC_TYPE,
    LINK_PAYMENT_PERIOD,
    LINK_ISSUE_USER,
    LINK_ISSUE_SERVICE,
    LINK_USER_PROFILE,
)

VAULT = (*HUBS, *SATELLITES, *LINKS)
VAULT_CLOSING_PERIODS = tuple(
    SAT_BILLING_PER_CLOSING if table is SAT_BILLING_PER else table for table in VAULT
)
HUB_BY_ENTITY = {hub.owner: hub for hub in HUBS}

# Tables with the same structure that are unioned on read, keyed by the label identifying each table's rows.
MASTER_CODE_HUBS = {
    hub.owner.name: hub
    for hub in (HUB_SEGMENT, HUB_DISTR, HUB_BILLING_MODE, HUB_REG_PER)
}
EVENT_CODE_HUBS = {
    hub.owner.name: hub
    for hub in (HUB_TARIFF, HUB_SERVICE, HUB_BILLING_PER, HUB_PAYMENT_DOC_TYPE)
}
PAYMENT_LINKS = {
    "user": LINK_PAYMENT_USER,
    "doc_type": LINK_PAYMENT_DOC_TYPE,
    "billing_per": LINK_PAYMENT_PERIOD,
}
BILLING_LINKS = {
    "user": LINK_BILLING_USER,
    "billing_per": LINK_BILLING_PERIOD,
    "tariff": LINK_BILLING_TARIFF,
    "service": LINK_BILLING_SERVICE,
}
ISSUE_LINKS = {"user": LINK_ISSUE_USER, "service": LINK_ISSUE_SERVICE}
FIXED_TERM_LINKS = {"tariff": LINK_USER_TARIFF, "service": LINK_USER_SERVICE}
RENEWED_TERM_LINKS = {
    label: replace(link, name=f"{link.name}_renewed", rule=LoadStrategy.SNAPSHOT)
    for label, link in FIXED_TERM_LINKS.items()
}
