"""Keys and references found in small tables, against a search over all column sets and pairs."""

from itertools import combinations

from ledgerloom.plans.discovery import discover_constraints, find_references


def expected(tables):
    tables = {name: (columns, sorted(set(rows), key=str)) for name, (columns, rows) in tables.items()}
    out = set()
    for name, (columns, rows) in tables.items():
        keys = []
        usable = sorted(c for i, c in enumerate(columns) if rows and all(r[i] is not None for r in rows))
        for size in range(1, len(usable) + 1):
            for chosen in combinations(usable, size):
                distinct = len({tuple(r[columns.index(c)] for c in chosen) for r in rows})
                if distinct >= 0.95 * len(rows) and not any(set(k) <= set(chosen) for k in keys):
                    keys.append(chosen)
                    out.add(("key", name, ",".join(chosen), None, None, round(100 * distinct / len(rows), 2)))
        for other, (other_columns, other_rows) in tables.items():
            for i, c in enumerate(columns):
                for j, p in enumerate(other_columns):
                    values = [r[i] for r in rows if r[i] is not None]
                    parents = {r[j] for r in other_rows}
                    if other != name and values and all(isinstance(v, str) for v in values) and sum(v in parents for v in values) >= 0.95 * len(values):
                        out.add(("reference", name, c, other, p, round(100 * sum(v in parents for v in values) / len(values), 2)))
    return out


def test_findings_equal_a_search_over_everything(spark):
    parents = [(f"p{i}", f"name {i % 7}", i % 5) for i in range(40)] + [("p0", "name 0", 0)]
    children = [(f"p{i % 41}", f"c{i // 2}", i % 2, None if i == 3 else f"p{i % 3}") for i in range(60)] + [("p1", "c0", 1, "p1")]
    tables = {"parents": (["id", "label", "group"], parents), "children": (["parent", "code", "part", "other"], children), "empty": (["id", "text"], [])}
    types = {"parents": "id string, label string, group int", "children": "parent string, code string, part int, other string", "empty": "id string, text string"}
    rows = discover_constraints({name: spark.createDataFrame(rows, types[name]) for name, (_, rows) in tables.items()}).collect()
    found = {tuple(r) for r in rows}
    assert len(rows) == len(found) and found == expected(tables)
    assert ("key", "children", "code,part", None, None, 100.0) in found and any(r[:5] == ("reference", "children", "parent", "parents", "id") for r in found)


def test_values_are_not_gathered_in_lists(spark, capsys):
    # Lists of many values are sorted as objects, which took longer than a join.
    tables = {"a": spark.createDataFrame([("x",), ("x",), ("y",)], "id string"), "b": spark.createDataFrame([("x",), ("y",), ("z",)], "ref string")}
    references = find_references(tables)
    references.explain()
    assert "ObjectHashAggregate" not in capsys.readouterr().out
    assert [(r.table_name, r.parent_table, r.holds_pct) for r in references.collect()] == [("a", "b", 100.0)]
