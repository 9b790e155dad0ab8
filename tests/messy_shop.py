"""Randomly generated, deliberately dirty shop data for the tests. All of it is synthetic.

The data is skewed (one hot key holds a third of each table), nullable columns are often null, and
rows are duplicated. Timestamps fall on coarse intervals with a microsecond of jitter, so ties and
exact boundary values are common.
"""

import json
import random
from datetime import datetime, timedelta

from tests.tables import START, money

N_USERS = 40
N_PRODUCTS = 30
N_ORDERS = 150
N_DAYS = 45

CITIES = [
    "Élvan",
    " élvan ",
    "ÉLVAN",
    "Port  Ilvex",
    "port ilvex",
    "Ульм",
    "",
    "  ",
    "Lone",
]
EMAILS = [
    "a@shop.example",
    " A@Shop.example",
    "b@shop.example",
    "",
    " ",
    "ü@shop.example",
]
TIERS = ["basic", "plus", "premium"]
CHANNELS = ["social", "Social", "video", "unknown"]
STATUSES = ["created", "paid", "shipped", "delivered", "returned", "cancelled", "Paid"]
EVENT_NAMES = (
    ["view"] * 4
    + ["cart", "purchase"] * 3
    + ["checkout", "search", "search", "open", "View"]
)
URLS = [
    "https://shop.example/?utm_source=Mail",
    "https://shop.example/a b?x=1&utm_source=ads%20x#top",
    "https://shop.example/?utm_source=&utm_source=second",
    "https://shop.example/?utm_source&utm_source=second",
    "https://shop.example/#?utm_source=fragment",
    "https://shop.example/?prev_utm_source=old",
    "https://shop.example/?next=/a?utm_source=inner",
    "https://shop.example/?utm_source=a=b&c",
]
PROPS = [
    '{"value_cents": 250, "q": "Red  Shoes", "hits": 0}',
    '{"q": "\\tred\\u0020shoes\\n", "hits": 0.0, "value_cents": -40}',
    '{"value_cents": "250", "q": "ÉTÉ", "hits": "0"}',
    '{"value_cents": 2.0, "q": 7, "hits": 3}',
    '{"value_cents": 99, "q": "cut", "hi',
    '{"value_cents": 99, "q": "trailing"} x',
    "{'value_cents': 99, 'q': 'single'}",
    '[{"value_cents": 99, "q": "list"}]',
    '{"inner": {"value_cents": 99}, "q": "  "}',
    "",
]
PRICE_LINES = [
    "{sku},{n}.5,{n},",
    ' {sku} , {n} , 007 ,"a, ""b"""',
    '"{sku}","{n}.25","3",x',
    "{sku},0.00,1,",
    "{sku},{n},5,50,",
    "{sku},1.234,1,",
    "{sku},2,-1,",
    '{sku},2,1,"open',
    "{sku},2",
    "sku,price,stock,note",
    "",
]
BODIES = [
    "",
    " ",
    "fine",
    ' "quoted", \\ back\\',
    "two\r\nlines\rthree\n",
    "\\N",
    "плед 👍\t",
    '""',
]
PRICES = [
    10.005,
    -2.125,
    0.0,
    -0.0,
    7.5,
    1234.565,
    float("nan"),
    float("inf"),
    float("-inf"),
]


class MessyDataRandom(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def key(self, max_id):
        """Return a skewed id: 1 a third of the time, and occasionally above ``max_id``."""
        return 1 if self.random() < 1 / 3 else self.randint(1, max_id + 2)

    def time(self):
        day = self.randrange(N_DAYS)
        half_hour = self.choice([0, 1, 2, 3, 4, 5, 47])
        jitter = self.choice([0, 0, 0, 1, -1])
        return START + timedelta(days=day, minutes=30 * half_hour, microseconds=jitter)

    def arrival(self, ts):
        delay_hours = self.choice([0, 0, 0, 0, 1, 1, 23, 24, 24, 70, -1])
        return ts + timedelta(hours=delay_hours, microseconds=self.choice([0, 0, 0, 1]))

    def amount(self):
        return money(self.pick([0, 5, 5, 9.99, 20, 20, 310.5, -4]))

    def with_copies(self, rows):
        all_rows = (
            rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * (len(rows) // 8)
        )
        return self.sample(all_rows, len(all_rows))


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = MessyDataRandom(seed)
    return {
        "app_log": rng.with_copies(_generate_events(rng)),
        "order_feed": rng.with_copies(revisions := _generate_order_revisions(rng)),
        "payment_inbox": _generate_payment_messages(rng, revisions),
        **_generate_account_tables(rng),
        **_generate_catalogue_tables(rng),
        **_generate_marketing_tables(rng),
        **_generate_wholesale_tables(rng),
    }


def _generate_events(rng: MessyDataRandom) -> list[dict]:
    def make_event(event_id, ts, device_id):
        context = {
            "platform": rng.pick(["ios", "web", "Web"]),
            "app_version": rng.pick("12"),
        }
        return {
            "event_id": event_id,
            "user_id": rng.maybe(rng.key(N_USERS)),
            "device_id": device_id,
            "event_name": rng.pick(EVENT_NAMES),
            "event_ts": rng.maybe(ts),
            "received_ts": rng.arrival(ts),
            "product_id": rng.maybe(rng.key(N_PRODUCTS)),
            "order_id": rng.maybe(rng.key(N_ORDERS)),
            "url": rng.pick(URLS),
            "context": rng.maybe(context),
            "load_ms": rng.maybe(rng.randint(-1, 50)),
            "props": rng.pick(PROPS),
        }

    ids = rng.sample(range(10_000), 2_300)
    events = [
        make_event(ids.pop(), rng.time(), rng.maybe(rng.key(12))) for _ in range(2_000)
    ]
    while ids:
        around_midnight = START + timedelta(days=3, seconds=rng.randrange(-90, 90, 3))
        events.append(
            make_event(
                ids.pop(), around_midnight, rng.choice([101, 101, 102, 102, 103])
            )
        )
    for i in range(60):
        chain_event = make_event(20_000 + i, rng.time(), rng.maybe(200 + i // 2))
        events.append(chain_event | {"user_id": 200 + (i + 1) // 2})
    return events


def _generate_order_revisions(rng: MessyDataRandom) -> list[dict]:
    revisions = []
    for order_id in range(1, N_ORDERS + 1):
        user_id, ordered_ts = rng.key(N_USERS), rng.time()
        n_revisions = 100 if order_id == 1 else rng.randint(1, 4)
        for revision_number in rng.sample(range(1, n_revisions + 2), n_revisions):
            updated_ts = ordered_ts + timedelta(
                days=rng.randrange(9) * (revision_number > 1)
            )
            revisions.append(
                {
                    "order_id": order_id,
                    "revision": revision_number,
                    "user_id": rng.maybe(user_id),
                    "status": rng.choice(STATUSES),
                    "total": rng.amount(),
                    "ordered_ts": rng.maybe(ordered_ts) or rng.time(),
                    "updated_ts": updated_ts,
                    "received_ts": rng.arrival(updated_ts),
                }
            )
    return revisions


def _generate_payment_messages(
    rng: MessyDataRandom, revisions: list[dict]
) -> list[dict]:
    def make_payload():
        fields = {
            "payment_id": rng.choice([f"pay-{rng.key(90)}"] * 8 + ["", 12]),
            "kind": rng.choice(["charge"] * 5 + ["refund", "Charge"]),
            "amount_cents": rng.choice(
                [500, 500, 2000, 2000, 999, 0, -5, "500", 500.0, 2**63]
            ),
            "paid_at": rng.choice(
                ["2024-03-10T02:30:00Z"] * 4
                + ["2024-02-29T23:59:59Z"] * 4
                + [
                    "2024-02-30T10:00:00Z",
                    "2024-03-01 09:30:00",
                    "2024-03-01T24:00:00Z",
                ]
            ),
            "method": rng.choice(
                [{"type": "card"}, {"type": 3}, "card", None, [{"type": "x"}]]
            ),
        }
        text = json.dumps(fields, indent=rng.choice([None, 1]))
        return rng.pick(
            [text] * 12 + [text[:-1], text + "}", f"[{text}]", "null", "{}"]
        )

    return [
        {
            "message_id": message_id,
            "order_id": rng.maybe(order["order_id"]),
            "received_ts": rng.arrival(order["ordered_ts"]),
            "payload": make_payload(),
        }
        for message_id, order in enumerate(rng.choices(revisions, k=500))
    ]


def _generate_account_tables(rng: MessyDataRandom) -> dict[str, list[dict]]:
    def make_profile():
        return {
            "email": rng.pick(EMAILS),
            "city": rng.pick(CITIES),
            "tier": rng.pick(TIERS),
        }

    shoppers = [
        {
            "user_id": user_id,
            "signed_up_ts": rng.time(),
            "birth_year": rng.pick([1900, 71, 1923, 1924, 1980, 1991, 2010, 2011]),
            "channel": rng.pick(CHANNELS),
            "referrer_id": rng.pick(
                [user_id - 1, user_id - 1, rng.key(N_USERS), user_id + 1]
            ),
            **make_profile(),
        }
        for user_id in range(1, N_USERS + 1)
    ]
    changes = [
        {
            "change_id": change_id,
            "user_id": rng.key(N_USERS),
            "op": rng.choice("UUUIDd"),
            "changed_ts": (changed_ts := rng.time()),
            "received_ts": rng.arrival(changed_ts),
            **rng.choice(
                [make_profile(), make_profile() | {"city": None, "tier": "plus"}]
            ),
        }
        for change_id in range(-5, 200)
    ]
    return {"shoppers": shoppers, "shopper_feed": rng.with_copies(changes)}


def _generate_catalogue_tables(rng: MessyDataRandom) -> dict[str, list[dict]]:
    tags = ["New", " new ", "ÉTÉ", "été", "", None, "a  b"]
    return {
        "categories": [
            {
                "category_id": category_id,
                "parent_id": rng.pick([category_id - 1, category_id - 1, rng.key(25)]),
                "category_name": rng.choice(["Home", " Toys", "A > B"]),
            }
            for category_id in range(1, 26)
        ],
        "products": [
            {
                "product_id": product_id,
                "sku": rng.choice(["SK-", "sk-"]) + str(rng.randint(1, 20)),
                "title": rng.pick(BODIES),
                "category_id": rng.maybe(rng.key(25)),
                "list_price": rng.amount(),
                "tags": rng.maybe(rng.choices(tags, k=rng.randrange(4))),
            }
            for product_id in range(1, N_PRODUCTS + 1)
        ],
        "order_lines": [
            {
                "line_id": line_id,
                "order_id": rng.key(rng.choice([8, N_ORDERS, N_ORDERS, N_ORDERS])),
                "product_id": rng.maybe(rng.key(N_PRODUCTS)),
                "quantity": rng.pick([1, 1, 2, 3, 0, -1]),
                "unit_price": rng.amount(),
            }
            for line_id in range(1_000)
        ],
        "price_uploads": [
            {
                "upload_line_id": line_id,
                "file_name": f"prices_{line_id // 20}.csv",
                "uploaded_ts": START + timedelta(days=rng.randrange(3)),
                "raw_line": rng.choice(PRICE_LINES).format(
                    sku=f"sK-{rng.key(20)}", n=line_id
                ),
            }
            for line_id in range(200)
        ],
        "reviews": [
            {
                "review_id": review_id,
                "product_id": rng.key(N_PRODUCTS),
                "user_id": rng.maybe(rng.key(N_USERS)),
                "written_ts": rng.time(),
                "stars": rng.maybe(rng.randint(0, 6)),
                "body": rng.pick(BODIES),
            }
            for review_id in range(120)
        ],
    }


def _generate_marketing_tables(rng: MessyDataRandom) -> dict[str, list[dict]]:
    spend_reports = [
        {
            "campaign_id": campaign_id,
            "spend_date": (START + timedelta(days=day)).date(),
            "reported_ts": START + timedelta(days=day + delay),
            "channel": rng.pick(CHANNELS),
            "spend": rng.amount(),
        }
        for campaign_id in range(3)
        for day in range(0, 90, 15)
        for delay in range(rng.randint(1, 3))
    ]
    arms = {
        "three_arms": ["control", "variant_a", "variant_b"],
        "two_arms": ["control", "control", "variant_a"],
        "no_control": ["Control", "variant_a"],
        "one_arm": ["control"],
    }
    exposures = []
    for exposure_id in range(260):
        experiment = rng.choice(list(arms))
        user_id = rng.key(N_USERS)
        assigned_arm = arms[experiment][user_id % len(arms[experiment])]
        exposures.append(
            {
                "exposure_id": exposure_id,
                "experiment": experiment,
                "arm": rng.maybe(assigned_arm) or rng.choice(arms[experiment]),
                "user_id": rng.maybe(user_id),
                "exposed_ts": rng.time(),
            }
        )
    return {
        "ad_spend": rng.with_copies(spend_reports),
        "exposures": rng.with_copies(exposures),
    }


def _generate_wholesale_tables(rng: MessyDataRandom) -> dict[str, list[dict]]:
    line_items = [
        {
            "l_orderkey": rng.key(100),
            "l_partkey": rng.maybe(rng.key(30)),
            "l_suppkey": rng.maybe(rng.key(12)),
            "l_linenumber": rng.maybe(rng.randint(1, 4)),
            "l_extendedprice": rng.pick(PRICES),
        }
        for _ in range(250)
    ]
    return {
        "region": [{"r_regionkey": key, "r_name": f"REGION_{key}"} for key in range(2)],
        "nation": [
            {"n_nationkey": key, "n_name": f"NATION_{key}", "n_regionkey": key % 3}
            for key in range(1, 6)
        ],
        "customer": [
            {"c_custkey": key, "c_nationkey": rng.maybe(rng.key(5))}
            for key in range(20)
        ],
        "supplier": [
            {
                "s_suppkey": key,
                "s_name": rng.pick(CITIES),
                "s_nationkey": rng.maybe(rng.key(5)),
            }
            for key in range(25)
        ],
        "part": [
            {
                "p_partkey": key if key < 28 else 2**60 + key,
                "p_name": rng.pick([*CITIES, "￮", "😀"]),
                "p_brand": rng.pick("aA "),
                "p_type": rng.pick("xy"),
                "p_retailprice": rng.pick(PRICES),
            }
            for key in range(30)
        ],
        "orders": [
            {
                "o_orderkey": key,
                "o_custkey": rng.maybe(rng.key(20)),
                "o_totalprice": rng.pick(PRICES),
                "o_orderdate": rng.maybe(
                    datetime(rng.choice([1995, 1996, 1999, 2000]), 1, 1)
                ),
            }
            for key in range(100)
        ],
        "lineitem": rng.with_copies(line_items),
    }
