"""A small dataset covering every edge case that the tables allow. All names, addresses and cards are synthetic."""

from __future__ import annotations

from random import Random

from tests.support import at

HOT_USER = 7
HOT_CARD = "wallet"

_EMAILS = [
    "olena_77@plumpost.example",
    "dr.koval@yarrowmail.example",
    "OLENA@PLUMPOST.EXAMPLE",
    " padded @oxbowbox.example ",
    "no-at-sign",
    "two@heronmail.example@extra",
    "trailing@",
    "@ivorysky.example",
    "x@unknown",
    "x@unk",
    "ольга٧３@pikevault.example",
    "a" * 300 + "@plumpost.example",
    "",
    None,
]
_HOLDERS = [
    "OLENA KOVAL",
    "olena koval",
    " OLENA\tKOVAL ",
    "Zoë Koval",
    "ОЛЬГА 💳",
    "x y " * 900,
    HOT_CARD,
    " ",
    "",
    None,
]
_COUNTRIES = ["Avaria", "Avaria", "Avaria", "AVARIA", "Borland", "unk", "", None]
_ERRORS = [
    "fraud",
    "antifraud",
    "Fraud",
    "3ds error",
    "do not honor",
    "cvv error",
    " ",
    "",
    None,
    None,
]
_TYPES = ["card_init"] * 3 + [
    "card_recurring",
    "google-pay",
    "apple-pay",
    "resign",
    "CARD_INIT",
    None,
]
_AMOUNTS = [0.0, -0.0, -3.5, 0.1, 0.1, 0.99, 1.0, 4.99, 5.0, 14.99, 7.5e6, None]
_GAP_SECONDS = [
    0,
    0,
    1e-6,
    5,
    10,
    30,
    59.999999,
    60,
    300,
    1800,
    1800.000001,
    3600,
    20_000,
    86_400,
]
_SCORES = [0.0, 0.0, 0.0, 0.0, 0.05, 0.3, 0.35, 0.5, 0.9, 0.945, 1.0]

# Field values for raw CSV lines. The later values in each list are deliberately malformed.
_LINE_TIMES = [
    "2024-01-01 00:00:00",
    "2024-01-01T00:30:00.5Z",
    "2024-01-02T05:45:00.000001+05:45",
    "2023-12-31 23:45:00-00:30",
    "20240101T010000",
    "2024-02-29",
    "",
    "#N/A N/A",
    "2023-02-29",
    "2024-01-01T24:00:00",
    "2024-01-01 00:00",
    "2024-01-01T00:00:00.1234567",
    " 2024-01-01",
    "2024-01-01Z",
]
_LINE_AMOUNTS = ["9.99", "-1", "0", '"007.50"', "NaN", "", "1e3", ".5", "5.", '"9,99"']
_LINE_TEXTS = [
    "plain",
    '"Koval, Olena"',
    '"say ""hi"""',
    '""""',
    '""',
    '"NA"',
    " NA",
    "💳",
    '"open',
    'in"side',
    '"a"b',
]


def _skewed_choice(rng: Random, values: list):
    """Pick a random value, biased towards the first half of the list."""
    return rng.choice(values if rng.random() < 0.4 else values[: len(values) // 2 + 1])


def _generate_users(rng: Random) -> list[dict]:
    return [
        {
            "id_user": id_user,
            "timestamp_reg": at(
                rng.choice([0, 0, 3600, -86_400, 21_599.5, -1_800_000_000.25, None])
            ),
            "email": rng.choice(_EMAILS),
            "gender": rng.choice(["male", "Male", "female", None]),
            "reg_country": rng.choice(_COUNTRIES),
            "traffic_type": rng.choice(
                ["organic", "ppc", "cpa", "remarketing", "unk", None]
            ),
            "is_fraud": label,
            "split": (
                "train" if (label is not None) != (rng.random() < 0.05) else "test"
            ),
        }
        for id_user in [-5, *range(150), 2**62]
        for label in [rng.choice([0, 0, 0, 0, 1, None, None])]
    ]


def _generate_attempts(rng: Random) -> list[dict]:
    rows = []
    for id_user in [-5, *range(160), 2**62]:
        offset_seconds = rng.choice([-7200, 0, 0, 86_400])
        for _ in range(
            400 if id_user == HOT_USER else rng.choice([0, 1, 1, 2, 3, 5, 6, 20])
        ):
            offset_seconds += rng.choice(_GAP_SECONDS)
            chained_cards = [f"chain-{id_user}", f"chain-{id_user + 1}"]
            unshared_card = (
                f"own-{id_user}-{rng.randrange(30)}" if id_user < 50 else None
            )
            cards = (
                [HOT_CARD, unshared_card, "", None]
                if unshared_card
                else [*chained_cards * 4, None]
            )
            rows.append(
                {
                    "id_user": id_user,
                    "timestamp_tr": at(None if rng.random() < 0.08 else offset_seconds),
                    "amount": rng.choice([*_AMOUNTS, round(rng.uniform(0, 50), 2)]),
                    "status": rng.choice(
                        ["fail"] * 7 + ["success", "success", "pending", "FAIL", None]
                    ),
                    "transaction_type": rng.choice(_TYPES),
                    "error_group": rng.choice(_ERRORS),
                    "currency": rng.choice(["QDL", "QDL", "QEU", None]),
                    "card_brand": rng.choice(["ORVELA", "ORVELA", "JUNEVO", "", None]),
                    "card_type": rng.choice(
                        ["DEBIT", "CREDIT", "PREPAID", "debit", None]
                    ),
                    "card_country": rng.choice(_COUNTRIES),
                    "card_holder": rng.choice(
                        _HOLDERS
                        if id_user < 50
                        else ["CARD HOLDER", f"NAME {id_user // 2}"]
                    ),
                    "card_mask_hash": rng.choice(cards),
                    "payment_country": rng.choice(_COUNTRIES),
                }
            )
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return [{"tx_id": tx_id, **row} for tx_id, row in enumerate(rows)]


def _generate_scores(rng: Random, users: list[dict]) -> list[dict]:
    def sample_score(label: int | None) -> float:
        return (
            rng.choice(_SCORES)
            if rng.random() < 0.4
            else rng.random() ** (0.3 if label else 6)
        )

    scored_users = [*rng.sample(users, len(users) - 5), {"id_user": 999, "is_fraud": 1}]
    models = ["p1", "p2", "p3", "p_old"]
    return [
        {
            "id_user": user["id_user"],
            **{model: sample_score(user["is_fraud"]) for model in models},
        }
        for user in scored_users
    ]


def _generate_lines(rng: Random, file_kind: str, generate_fields) -> list[dict]:
    rows = []
    for line_id in range(300):
        split = rng.choice(["train", "test", "Train"])
        id_user = _skewed_choice(
            rng,
            [
                str(HOT_USER),
                *(str(rng.randrange(170)) for _ in range(5)),
                "",
                "-5",
                "9" * 19,
            ],
        )
        line = ",".join(
            [id_user, _skewed_choice(rng, _LINE_TIMES), *generate_fields(split)]
        )
        line = rng.choice(
            [line] * 30 + [None, "", "id_user,anything", line[:9], line + ",extra"]
        )
        rows.append(
            {
                "line_id": line_id,
                "file_name": f"{split}_{file_kind}_{line_id % 2}.csv",
                "line": line,
            }
        )
    return rows + rng.choices(rows, k=30) + [rows[3]] * 150


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate skewed tables: one user has a third of the attempts, and one line is a third of each raw table."""
    rng = Random(seed)

    def generate_user_fields(split: str) -> list[str]:
        label = (
            [_skewed_choice(rng, ["0", "1", '"1"', "", "2"])]
            if split == "train"
            else []
        )
        return [
            _skewed_choice(rng, _LINE_TEXTS),
            "male",
            "Avaria",
            rng.choice(["ppc", "None"]),
            *label,
        ]

    def generate_attempt_fields(split: str) -> list[str]:
        payment_fields = [
            rng.choice(["fail", "fail", "success"]),
            "card_init",
            "",
            "QDL",
            "ORVELA",
            "DEBIT",
            "Avaria",
        ]
        card = rng.choice([HOT_CARD, f"chain-{rng.randrange(50, 160)}", "fresh", ""])
        return [
            _skewed_choice(rng, _LINE_AMOUNTS),
            *payment_fields,
            _skewed_choice(rng, _LINE_TEXTS),
            card,
            "null",
        ]

    users = _generate_users(rng)
    return {
        "users": users,
        "attempts": _generate_attempts(rng),
        "risk_scores": _generate_scores(rng, users),
        "user_lines": _generate_lines(rng, "users", generate_user_fields),
        "attempt_lines": _generate_lines(rng, "transactions", generate_attempt_fields),
    }
