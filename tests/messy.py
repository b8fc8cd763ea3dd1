"""Small source tables covering the edge cases that the sources are allowed to contain.

All data is synthetic, including the malformed JSON. The tables contain nulls, orphaned foreign
keys, negative ids, duplicate rows, ties, timestamps on and next to every boundary, and skewed keys
that hold a third of a table's rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from studyclock.vocabulary import DECISIONS, KNOWN_STATUSES
from tests.rows import (
    make_ai_study_log,
    make_qc_check,
    findings_json,
    make_tat_metric,
    report,
    make_model_response,
    rules_json,
    status,
    make_study,
)

ONE_MICROSECOND = timedelta(microseconds=1)

SITES = {
    1: "Ondravel North",
    2: ' the ONDRAVEL "Annex",\nfloor 2 ',
    3: "Ondravel North",
    -4: "Élan Ondravel",
    5: "Ondra vel",
    6: None,
    7: "",
}
AGREED_LIMITS = {
    1: {},
    -2: {"xray_limit_min": 200, "mri_limit_min": 60},
    3: {"ct_limit_min": 0},
}
GROUP_MEMBERSHIPS = [
    (1, 1),
    (1, 1),
    (1, 6),
    (-2, 1),
    (-2, -4),
    (-2, 7),
    (3, 99),
    (3, None),
    (8, 2),
]
ACCOUNTS = {
    101: ("Auto", "One"),
    300: ("Zoë", "Ash "),
    301: (None, "Birch"),
    302: ("", ""),
}
REASONS = {1: "Poor image", 2: None, 3: "poor  image"}
CATALOGUE = {
    1: "CT Brain",
    2: "ct-brain",
    3: None,
    4: "MRI Spine Lumbar",
    5: "--",
    43: "XRAY Crâne",
}

RULES = [
    rules_json("CT Brain"),
    rules_json("CT Brain", "CT PNS", "ct  brain"),
    rules_json("CT PNS", "MRI Spine (Lumbar)", "XRAY Crane 🦴", code="4"),
    rules_json("XRAY Radiograph Chest", code=43),
    rules_json("XRAY Radiograph Knee [left]", code="43"),
    rules_json("xray radiograph spine", code=430),
    rules_json("US Abdomen and pelvis with full bladder", code=2**63),
    rules_json(7, None, ["CT Brain"], "--", code=4.5),
    rules_json(),
    '{"mod_study": 43, "list": ["CT Brain"]}',
    '{"list":"CT Brain","mod_study":43}',
    '"{"list":["CT Brain","CT PNS"],"mod_study":43}"',
    '{"list":["CT Brain","CT PNS"]} and more',
    '{"mod_study":43,"list":["CT Bra',
    "[]",
    "{}",
    "",
    None,
]
FINDINGS = [
    *map(
        findings_json,
        ["Normal", "Critical", "critical ", "Anormalé", " ", "", None, 3, {"a": "b"}],
    ),
    findings_json("Normal")[:-1],
    findings_json("Normal") + "}",
    '{"error":"timeout"}',
    '{"findings":"none"}',
    "",
    None,
]
AGES = [
    "45Y",
    "014 yrs",
    "15",
    "18M",
    "3Y 4M",
    "21D",
    "-1Y",
    "４２Y",
    "99999999999",
    "old",
    "",
    None,
]
MODALITIES = [
    "XRAY",
    "XRAY",
    "CT",
    "CT",
    "MRI",
    "NM",
    "US",
    "PET-CT",
    "MRI,CT",
    "ct",
    "",
    None,
]
INVALID_STATUSES = ["completed", "MERGED ", None]
STATUSES = [
    *KNOWN_STATUSES,
    *3 * ["ASSIGNED", "REPORTED"],
    "COMPLETED",
    *INVALID_STATUSES,
]

BOUNDARY_TIMES = [
    datetime(2024, 2, 1),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 12, 8),
    datetime(2024, 3, 20, 14),
    datetime(2024, 3, 22),
    datetime(2024, 3, 24, 17, 10),
    datetime(2024, 3, 24, 20),
    datetime(2024, 3, 25),
]
DELAYS = [
    timedelta(minutes=m) for m in (-5, 0, 0, 1, 15, 15, 30, 30, 61, 240, 1_440, 20_000)
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    choice = rng.choice

    def generate_ids(count: int) -> list[int]:
        return rng.sample(range(-(2**20), 2**21), count)

    def generate_arrival_time() -> datetime:
        if rng.random() < 0.3:
            return choice(BOUNDARY_TIMES) - choice([0, 1]) * ONE_MICROSECOND
        return datetime(2024, 3, 27) - timedelta(
            minutes=5 * int(rng.triangular(0, 20_000, 0))
        )

    def generate_children(
        parents: list[dict], count: int
    ) -> list[tuple[int, int | None, datetime]]:
        """Return rows of id, foreign key (possibly null or orphaned) and a time near the parent's."""
        rows = []
        for id in generate_ids(count):
            parent = parents[0] if rng.random() < 1 / 3 else choice(parents)
            fk = choice([None, 2**40]) if rng.random() < 0.06 else parent["id"]
            rows.append(
                (
                    id,
                    fk,
                    parent["created_at"]
                    + choice(DELAYS)
                    + choice([0, 0, 1]) * ONE_MICROSECOND,
                )
            )
        return rows

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 10)
        rng.shuffle(rows)
        return rows

    studies = [make_study(2**21)] + [
        make_study(
            id,
            generate_arrival_time(),
            order_id=choice([None, "", " ", *3 * [f"O-{rng.randrange(400)}"]]),
            patient_id=choice(
                [None, "", "na", "0", f" p{id % 40}", f"P{id % 40}", f"00{id % 9}"]
            ),
            client_fk=choice([1, 1, 1, *SITES, 99, None]),
            patient_age=choice(AGES),
            rules=choice(RULES + RULES[:4]),
            modalities=choice(MODALITIES),
        )
        for id in generate_ids(500)
    ]
    account_ids = [*ACCOUNTS, 101, 107, 108, None]
    reports = [
        report(id, fk, choice(account_ids), ts)
        for id, fk, ts in generate_children(studies, 900)
    ]
    qc_statuses = [*DECISIONS, "IN_REVIEW", "rejected", None]
    qc_names = ["Öz", " öz", "Ann", " ", None]
    tat_minutes = [None, -3, 0, 60, 61, 180, 181, 241, 1_441, 10**12]
    return {
        "studies": studies,
        "reports": reports,
        "study_statuses": add_duplicates(
            [
                status(id, fk, choice(STATUSES), ts, choice(account_ids))
                for id, fk, ts in generate_children(studies, 3_000)
            ]
        ),
        "report_qcs": add_duplicates(
            [
                make_qc_check(id, fk, choice(qc_statuses), ts, choice(qc_names))
                for id, fk, ts in generate_children(reports, 900)
            ]
        ),
        "ai_model_responses": add_duplicates(
            [
                make_model_response(id, fk, choice(FINDINGS), ts)
                for id, fk, ts in generate_children(reports, 1_500)
            ]
        ),
        "ai_study_logs": add_duplicates(
            [
                make_ai_study_log(id, fk, choice([*REASONS, 8, 9, None]), ts)
                for id, fk, ts in generate_children(studies, 800)
            ]
        ),
        "client_tat_metrics": add_duplicates(
            [
                make_tat_metric(
                    fk,
                    choice(tat_minutes),
                    choice([ts, ts, None]),
                    choice([ts + DELAYS[-2], None]),
                )
                for _, fk, ts in generate_children(studies, 900)
                if fk is not None
            ]
        ),
        "client_sites": [{"id": id, "client_name": name} for id, name in SITES.items()],
        "ancillaries": [
            {"id": id, "first_name": first, "last_name": last}
            for id, (first, last) in ACCOUNTS.items()
        ],
        "ai_skip_reasons": [{"id": id, "reason": text} for id, text in REASONS.items()],
        "mod_studies": [{"id": id, "name": name} for id, name in CATALOGUE.items()],
        "hospital_groups": [
            {"id": id, **limits} for id, limits in AGREED_LIMITS.items()
        ],
        "group_sites": [
            {"group_fk": group, "client_fk": site} for group, site in GROUP_MEMBERSHIPS
        ],
    }
