"""The small hand-worked store: four CSV files and what they load to.

All names, addresses and e-mails here are made up for the tests.
"""

from __future__ import annotations

from pathlib import Path

CUSTOMERS_CSV = """ID,FN,LN,CT,ST,ZP,S1,S2,EM,BD
1,Ada,Stone,Holtsville,NY,00501,"1 Main St, Rear",,ada@example.com,1/2/1990
2,Ben,Reed,Austin,TX,73301,2 Oak Ave,Apt 4,ben@example.com,12/31/1985
3,Cy,adams,Austin City,TX,73301,3 Elm Rd,"",cy@example.com,
10,Di,Reed,Holtsville,NY,501,4 Pine Ln," ",di@example.com,00/00/0000
"""

PRODUCTS_CSV = """ID,name,currentPrice,qtyOnHand
2,Bolt,$2.50,10
10,Desk,"$1,200.00",3
11,Lamp,$20.00,5
12,Rug,$45.10,0
"""

ORDERS_CSV = """OID,CID
100,1
101,1
102,2
103,10
104,2
105,1
"""

ORDERLINES_CSV = """OID,PID
100,2
100,2
100,10
101,2
102,2
103,10
105,2
"""


def write_fixture(folder: str) -> dict[str, str]:
    """Write the four files into ``folder``; returns their paths by kind."""
    root = Path(folder)
    root.mkdir(parents=True, exist_ok=True)
    paths = {}
    for kind, text in (
        ("customers", CUSTOMERS_CSV),
        ("products", PRODUCTS_CSV),
        ("orders", ORDERS_CSV),
        ("orderlines", ORDERLINES_CSV),
    ):
        path = root / f"{kind}.csv"
        path.write_text(text)
        paths[kind] = str(path)
    return paths


def load_files(spark, folder: str):
    """The fixture as the four raw load tables."""
    from retailflow.plans.nightly import LoadFiles
    from retailflow.sources import raw as R

    p = write_fixture(folder)
    return LoadFiles(
        R.read_customers_csv(spark, p["customers"]),
        R.read_products_csv(spark, p["products"]),
        R.read_orders_csv(spark, p["orders"]),
        R.read_order_units_csv(spark, p["orderlines"]),
    )
