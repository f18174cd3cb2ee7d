"""Plain-Python versions of the parse-heavy jobs, written straight from their definitions.

They load whole tables into memory and loop, so they only suit the small test tables; the
tests compare the Spark jobs with them row for row.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq

OFFER_FIELDS = ["product", "price", "store", "url", "ean", "scraped_at",
                "DI_SEQUENCE_NUMBER", "DI_OPERATION_TYPE", "ODQ_CHANGEMODE", "ODQ_ENTITYCNTR"]
SEVEN = ["item", "nome", "marca", "tamanho", "produto_base", "categoria", "comestivel"]
CATEGORIES = {"Alimento", "Bebida", "Não Alimento"}
EDIBLE = {"SIM", "NÃO"}


class Raw(str):
    """A JSON number kept as the text it was written with."""


def _no_constant(name):
    raise ValueError(f"not JSON: {name}")


def strict_json(text: str):
    """Parse one strict JSON value; raises ValueError otherwise."""
    return json.loads(text, parse_float=Raw, parse_int=Raw, parse_constant=_no_constant)


def strict_object(line: str):
    body = line[1:] if line.startswith("\ufeff") else line
    try:
        v = strict_json(body)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def canonical(v):
    """Parsed value with numbers as numbers, for comparing JSON texts by value."""
    if isinstance(v, Raw):
        return float(v)
    if isinstance(v, dict):
        return {k: canonical(x) for k, x in v.items()}
    if isinstance(v, list):
        return [canonical(x) for x in v]
    return v


def parse_canonical(text):
    return None if text is None else canonical(strict_json(text))


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def is_blank(body: str) -> bool:
    return re.fullmatch(r"[ \t\n\x0b\f\r]*", body) is not None


def eligible(name: str) -> bool:
    return name.endswith(".json")


def field_text(v):
    if v is None:
        return None
    if isinstance(v, Raw):
        return str(v)
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(canonical(v))


def ingest_rows(tables_dir: str) -> list[tuple]:
    """Raw-table rows (known fields, parsed rescued value, DATASOURCE) of the eligible lines."""
    out = []
    for r in load(tables_dir, "offer_lines"):
        if not eligible(r["file_name"]) or is_blank(r["body"]):
            continue
        obj = strict_object(r["body"])
        if obj is None:
            body = r["body"][1:] if r["body"].startswith("\ufeff") else r["body"]
            out.append(tuple([None] * len(OFFER_FIELDS)) + (("raw", body), r["file_name"]))
            continue
        extra = {k: canonical(v) for k, v in obj.items() if k not in OFFER_FIELDS}
        out.append(tuple(field_text(obj.get(f)) for f in OFFER_FIELDS)
                   + (("obj", json.dumps(extra, sort_keys=True)) if extra else None,
                      r["file_name"]))
    return out


def rescued_lines(tables_dir: str) -> list[tuple]:
    out = []
    for r in load(tables_dir, "offer_lines"):
        if not eligible(r["file_name"]) or is_blank(r["body"]):
            continue
        obj = strict_object(r["body"])
        if obj is None:
            body = r["body"][1:] if r["body"].startswith("\ufeff") else r["body"]
            out.append((r["file_name"], r["line_no"], ("raw", body), True))
        else:
            extra = {k: canonical(v) for k, v in obj.items() if k not in OFFER_FIELDS}
            if extra:
                out.append((r["file_name"], r["line_no"],
                            ("obj", json.dumps(extra, sort_keys=True)), False))
    return out


def malformed(tables_dir: str) -> list[tuple]:
    return [(r["file_name"], r["line_no"], r["body"]) for r in load(tables_dir, "offer_lines")
            if eligible(r["file_name"]) and not is_blank(r["body"])
            and strict_object(r["body"]) is None]


def drift_files(tables_dir: str) -> list[tuple]:
    keys, lines = defaultdict(set), Counter()
    for r in load(tables_dir, "offer_lines"):
        if not eligible(r["file_name"]) or is_blank(r["body"]):
            continue
        obj = strict_object(r["body"])
        if obj is None:
            continue
        extra = [k for k in obj if k not in OFFER_FIELDS]
        if extra:
            keys[r["file_name"]].update(extra)
            lines[r["file_name"]] += 1
    return [(f, tuple(sorted(keys[f])), lines[f]) for f in keys]


def _kind(v) -> str:
    if isinstance(v, dict):
        return "obj"
    if isinstance(v, list):
        return "arr"
    return "prim"


def _type_of(values: list, typed: bool = False) -> str:
    objs = [v for v in values if isinstance(v, dict)]
    if objs:
        fields = sorted({k for o in objs for k in o})
        return "struct<" + ",".join(f"{k}:{_type_of([o[k] for o in objs if k in o], typed)}"
                                    for k in fields) + ">"
    arrs = [v for v in values if isinstance(v, list)]
    if arrs:
        return "array<" + _type_of([x for a in arrs for x in a], typed) + ">"
    held = [v for v in values if v is not None]
    if typed and held:
        if all(isinstance(v, bool) for v in held):
            return "boolean"
        if all(isinstance(v, Raw) for v in held):
            whole = all(re.fullmatch("-?[0-9]+", v) and -2**63 <= int(v) < 2**63 for v in held)
            return "bigint" if whole else "double"
    return "string"


def schema_of_lines(bodies, typed: bool = False) -> list[tuple]:
    values = defaultdict(list)
    for body in bodies:
        for k, v in (strict_object(body) or {}).items():
            values[k].append(v)
    return [(k, _type_of(v, typed)) for k, v in values.items()]


def stored_schema(tables_dir: str, typed: bool = False) -> list[tuple]:
    return schema_of_lines((r["body"] for r in load(tables_dir, "offer_lines")
                            if eligible(r["file_name"]) and not is_blank(r["body"])), typed)


def load_audit(tables_dir: str) -> list[tuple]:
    agg = {}
    for r in load(tables_dir, "offer_lines"):
        a = agg.setdefault(r["file_name"], [r["spider"], 0, 0, 0, r["arrived_at"]])
        a[1] += 1
        if is_blank(r["body"]):
            a[2] += 1
        elif strict_object(r["body"]) is None:
            a[3] += 1
        a[4] = min(a[4], r["arrived_at"])
    return [(f, a[0], eligible(f), a[1], a[2], a[3], a[4]) for f, a in agg.items()]


# Model answers ---------------------------------------------------------------------------------

def strip_fence(text: str) -> str:
    t = text.strip(" \t\n\r\x0b\f")
    if t.startswith("```"):
        t = t.split("\n", 1)[1] if "\n" in t else ""
        if t == "```":
            t = ""
        elif t.endswith("\n```"):
            t = t[:-4]
        t = t.strip(" \t\n\r\x0b\f")
    return t


def elements(response: str):
    try:
        v = strict_json(strip_fence(response))
    except ValueError:
        return None
    if isinstance(v, list):
        return v
    if isinstance(v, dict):
        return [v]
    return None


def check(elems: list, items: list[str]) -> list[dict]:
    out, accepted = [], set()
    for pos, e in enumerate(elems):
        rec = {"pos": pos, "element": canonical(e), "item": None, "reason": None}
        if not isinstance(e, dict):
            rec["reason"] = "not_object"
        else:
            if isinstance(e.get("item"), str) and not isinstance(e.get("item"), Raw):
                rec["item"] = e["item"]
            if e.get("item") is None:
                rec["reason"] = "missing_item"
            elif any(f in e and e[f] is not None and (not isinstance(e[f], str)
                                                      or isinstance(e[f], Raw))
                     for f in SEVEN):
                rec["reason"] = "bad_type"
            elif e["item"] not in items:
                rec["reason"] = "unknown_item"
            elif (e.get("categoria") is not None and e["categoria"] not in CATEGORIES) or \
                    (e.get("comestivel") is not None and e["comestivel"] not in EDIBLE):
                rec["reason"] = "bad_domain"
            elif e["item"] in accepted:
                rec["reason"] = "duplicate"
            else:
                accepted.add(e["item"])
                for f in SEVEN[1:]:
                    rec[f] = e.get(f)
        out.append(rec)
    return out


def parsed_responses(tables_dir: str) -> list[dict]:
    rows = []
    for r in load(tables_dir, "model_responses"):
        r = dict(r)
        if r["response"] is None:
            r["status"] = "model_error"
        else:
            el = elements(r["response"])
            r["status"] = "bad_json" if el is None else "parsed"
            r["records"] = check(el, r["items"]) if el is not None else []
        rows.append(r)
    return rows


def md5(s: str) -> str:
    return hashlib.md5(s.encode("utf-8")).hexdigest()


def accepted(tables_dir: str) -> list[tuple]:
    best = {}
    for r in parsed_responses(tables_dir):
        for rec in r.get("records", []):
            if rec["reason"] is None:
                key = (r["requested_at"], r["response_id"])
                if rec["item"] not in best or key < best[rec["item"]][0]:
                    best[rec["item"]] = (key, rec)
    return [tuple([it] + [rec[f] for f in SEVEN[1:]] + [md5(it)])
            for it, (_, rec) in best.items()]


def rejects(tables_dir: str) -> list[tuple]:
    out = []
    for r in parsed_responses(tables_dir):
        base = (r["response_id"], r["run_id"])
        if r["status"] == "model_error":
            out.append(base + (None, None, "model_error", r["error"]))
        elif r["status"] == "bad_json":
            out.append(base + (None, None, "bad_json", r["response"]))
        else:
            carried = {rec["item"] for rec in r["records"]}
            for rec in r["records"]:
                if rec["reason"] is not None:
                    out.append(base + (rec["pos"], rec["item"], rec["reason"],
                                       json.dumps(rec["element"], sort_keys=True)))
            for it in r["items"]:
                if it not in carried:
                    out.append(base + (None, it, "unanswered", None))
    return out


def run_summary(tables_dir: str) -> list[tuple]:
    runs = defaultdict(lambda: {"calls": 0, "req": set(), "failed": 0, "bad": 0,
                                "asked": set(), "ok": set()})
    for r in parsed_responses(tables_dir):
        s = runs[r["run_id"]]
        s["calls"] += 1
        s["req"].add((r["bucket"], r["batch_no"]))
        s["failed"] += r["status"] == "model_error"
        s["bad"] += r["status"] == "bad_json"
        s["asked"].update(r["items"])
        s["ok"].update(rec["item"] for rec in r.get("records", []) if rec["reason"] is None)
    return [(k, s["calls"], len(s["req"]), s["calls"] - len(s["req"]), s["failed"], s["bad"],
             len(s["asked"]), len(s["ok"])) for k, s in runs.items()]


def pending(tables_dir: str) -> set[str]:
    done = {r["item"] for r in load(tables_dir, "products_classified")}
    return {r["product"] for r in load(tables_dir, "products_silver")
            if r["product"] is not None and r["product"] not in done}


def retry_capped(tables_dir: str, cap: int = 3) -> list[tuple]:
    fails = Counter()
    for r in parsed_responses(tables_dir):
        ok = {rec["item"] for rec in r.get("records", []) if rec["reason"] is None}
        for it in set(r["items"]):
            if it not in ok:
                fails[it] += 1
    return [(p, fails[p]) for p in pending(tables_dir) if fails[p] < cap]


def replay(tables_dir: str, cap: int = 3) -> list[tuple]:
    parsed = parsed_responses(tables_dir)
    starts = {}
    for r in parsed:
        starts[r["run_id"]] = min(starts.get(r["run_id"], r["requested_at"]), r["requested_at"])
    done = {r["item"] for r in load(tables_dir, "products_classified")}
    failures, out = Counter(), []
    for run in sorted(starts, key=lambda k: (starts[k], k)):
        rows = [r for r in parsed if r["run_id"] == run]
        asked = {it for r in rows for it in r["items"]}
        took = {}
        for r in sorted(rows, key=lambda r: (r["requested_at"], r["response_id"])):
            for rec in r.get("records", []):
                if rec["reason"] is None and rec["item"] not in took:
                    took[rec["item"]] = rec
        for it in sorted(asked):
            if it in done or failures[it] >= cap:
                continue
            if it in took:
                rec = took[it]
                out.append(tuple([it] + [rec[f] for f in SEVEN[1:]] + [md5(it), run]))
                done.add(it)
            else:
                failures[it] += 1
    return out


def fold(s: str) -> str:
    d = unicodedata.normalize("NFD", s)
    return "".join(c for c in d if not unicodedata.combining(c)).lower().strip().rstrip(".")


def echo_candidates(tables_dir: str) -> list[tuple]:
    out = []
    for r in parsed_responses(tables_dir):
        for rec in r.get("records", []):
            if rec["reason"] == "unknown_item":
                hits = {it for it in r["items"] if fold(it) == fold(rec["item"])}
                out.append((r["response_id"], rec["pos"], rec["item"], len(hits),
                            next(iter(hits)) if len(hits) == 1 else None))
    return out


def _fold_spelling(s: str) -> str:
    d = unicodedata.normalize("NFD", " ".join(s.split()))
    return "".join(c for c in d if not unicodedata.combining(c)).casefold()


def near_duplicates(tables_dir: str) -> list[tuple]:
    products = {r["product"] for r in load(tables_dir, "products_silver")
                if r["product"] is not None}
    labelled = {r["item"] for r in load(tables_dir, "products_classified")}
    groups = defaultdict(list)
    for p in products:
        groups[_fold_spelling(p)].append(p)
    out = []
    for members in groups.values():
        if len(members) > 1:
            first = min(members, key=lambda s: s.encode("utf-8"))
            out += [(p, first, len(members), p in labelled) for p in members]
    return out


def late_files(tables_dir: str, min_hours: int = 24) -> list[tuple]:
    import datetime as dt
    arrived = {}
    for r in load(tables_dir, "offer_lines"):
        if eligible(r["file_name"]):
            f = r["file_name"]
            arrived[f] = min(arrived.get(f, r["arrived_at"]), r["arrived_at"])
    out = []
    for f, at in arrived.items():
        parts = f.split("-")
        if len(parts) < 2:
            continue
        stamp = (parts[-2] + re.sub(r"\.json$", "", parts[-1]))[:14]
        if not re.fullmatch(r"[0-9]{14}", stamp):
            continue
        try:
            t = dt.datetime.strptime(stamp, "%Y%m%d%H%M%S")
        except ValueError:
            continue
        hours = round((at - t).total_seconds() / 3600, 2)
        if hours >= min_hours:
            out.append((f, t, at, hours))
    return out


def same_articles(tables_dir: str) -> list[tuple]:
    parent, stores = {}, defaultdict(set)

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    def bare(text):
        decomposed = unicodedata.normalize("NFD", text.lower())
        return re.sub(r"\s", "", "".join(c for c in decomposed if not unicodedata.combining(c)))

    for r in load(tables_dir, "offers_bronze"):
        p = r["product"]
        if p is None or not bare(p):
            continue
        stores[p].add(r["store"])
        parent[root(("product", p))] = root(("spelling", bare(p)))
        if r["ean"] is not None and r["ean"].strip():
            parent[root(("product", p))] = root(("ean", r["ean"]))
    groups = defaultdict(list)
    for p in stores:
        groups[root(("product", p))].append(p)
    out = []
    for members in groups.values():
        master = min(members, key=lambda p: (-len(stores[p] - {None}), p.encode("utf-8")))
        out += [(p, master, len(members)) for p in members]
    return out
