"""Hand-written raw tables for unit tests."""

import datetime as dt
from decimal import Decimal

from ledgerloom.schemas import RAW_SCHEMAS
from ledgerloom.sources.raw import RawTables

D = dt.date
TS = dt.datetime


def raw_tables(spark, **rows) -> RawTables:
    """Raw tables from lists of tuples in declared column order; absent tables are empty."""
    return RawTables(**{n: spark.createDataFrame(rows.get(n, []), RAW_SCHEMAS[n]) for n in RAW_SCHEMAS})


def branch(bid, name=None, city="Alder", province="North"):
    return (bid, name or f"{bid} Branch", city, province)


def product(pid, name=None, cat="deposit"):
    return (pid, name or f"{pid} plan", cat)


def customer(cid, rec, name="Ann Lee", segment="retail", city="Alder", province="North", dob=D(1980, 1, 1)):
    return (cid, name, dob, segment, city, province, D(2023, 1, 1), rec)


def account(aid, cid, bid="BR001", opened=D(2023, 1, 1), status="active", recv=TS(2023, 1, 1), atype="chequing"):
    return (aid, cid, bid, atype, opened, status, recv)


def txn(tid, aid, day, amount="10.00", bid="BR001", pid="PRD001", flag=False, recv=None, ttype="deposit",
        channel="branch"):
    amt = None if amount is None else Decimal(amount)
    return (tid, aid, bid, pid, day, amt, ttype, channel, flag, recv or TS(day.year, day.month, day.day, 12))


def loan(lid, cid, day, approved=True, defaulted=False, bid="BR001", pid="PRD001", amount="1000.00", rate="5.00"):
    return (lid, cid, bid, pid, day, Decimal(amount), approved, defaulted, Decimal(rate))
