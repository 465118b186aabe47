"""Names and known payload schemas of the app's backend logs."""

ALL_LOGS = ("action_log", "order_log", "gateway_log", "menu_log")

ACTION_SCHEMA = """
    userId string, ts bigint, action string, campaign string, stayMs string, topics string,
    device struct<os: string, version: string>,
    slots array<struct<pos: bigint, offer: string>>
"""

ORDER_SCHEMA = """
    orderNo string, userId string, ts bigint, status string, amount string, labels string,
    note string, channel string,
    client struct<geo: struct<region: string, zone: bigint>, os: string>,
    tags array<struct<name: string>>,
    coupons array<struct<code: string>>,
    promo struct<codes: array<bigint>, gifts: array<struct<name: string>>>,
    items array<struct<
        sku: bigint, name: string, status: string, price: double,
        spec: struct<size: bigint>,
        lots: array<struct<qty: bigint, depot: string>>
    >>
"""

# The schema contract between producers and consumers of the order table.
DECLARED_ORDER_SCHEMA = """
    orderNo string, ts bigint, channel string, refundNo string,
    tags array<struct<name: string>>,
    items array<struct<sku: bigint, lots: array<struct<qty: bigint>>>>,
    promo struct<codes: array<bigint>>
"""
