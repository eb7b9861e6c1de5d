"""Plain-Python statements of the release-selection rules, used as
brute-force references for the Spark operators on small inputs."""

import ast
import json
import re

WS = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0                　"


def strip(text):
    return None if text is None else text.strip(WS)


def _literal_ok(node):
    if isinstance(node, ast.Dict):
        return all(_literal_ok(k) and _literal_ok(v) for k, v in zip(node.keys, node.values))
    if isinstance(node, ast.List):
        return all(_literal_ok(e) for e in node.elts)
    if isinstance(node, ast.Constant):
        return isinstance(node.value, (str, int, float)) and not isinstance(node.value, bool)
    if isinstance(node, ast.UnaryOp) and isinstance(node.op, ast.USub):
        return _literal_ok(node.operand)
    return False


def parse(text):
    if text is None or text == "":
        return None
    try:
        return json.loads(text)
    except ValueError:
        pass
    try:
        tree = ast.parse(text.strip(), mode="eval").body
    except SyntaxError:
        return None
    if not _literal_ok(tree) or re.search(r",\s*[\]}]", text):
        return None
    return ast.literal_eval(tree)


def names(text):
    value = parse(text)
    if isinstance(value, dict):
        items = list(value.values())
    elif isinstance(value, list):
        items = value
    elif isinstance(value, str):
        return [value]
    else:
        return []
    out = []
    for item in items:
        if isinstance(item, str):
            out.append(item)
        elif isinstance(item, dict):
            out.extend(v for v in item.values() if isinstance(v, str))
    return out


def table_suffix(name):
    if name is None or "_" not in name:
        return None
    tail = name.rsplit("_", 1)[1]
    return tail or None


def manifest_suffix(text):
    if text is None or text == "":
        return None
    chosen = None
    for n in names(text):
        s = table_suffix(n)
        if s is not None:
            chosen = s
            break
    if chosen is None:
        chosen = table_suffix(text)
    if chosen is None or not re.fullmatch(r"[A-Za-z0-9]+", chosen):
        return None
    return chosen


def order_key(run):
    ts = run["run_start_time"]
    return (ts is None, -(ts.timestamp()) if ts is not None else 0, -(run["cohort_id"] or 0))


def ordered(runs):
    return sorted(runs, key=order_key)


def release_pair(runs):
    """(review suffix, baseline suffix, review id, baseline id) or None when
    the database has no QA run."""
    rs = ordered(runs)
    states = [strip(r["status"]) for r in rs]
    sufs = [manifest_suffix(r["table_info"]) for r in rs]
    qa = [i for i, s in enumerate(states) if s == "QA"]
    if not qa:
        return None
    i = qa[0]
    review = sufs[i]
    base = base_id = None
    for j, s in enumerate(states):
        if s == "LATEST" and sufs[j] is not None:
            base, base_id = sufs[j], rs[j]["cohort_id"]
            break
    if base is None and i + 1 < len(rs) and sufs[i + 1] is not None:
        base, base_id = sufs[i + 1], rs[i + 1]["cohort_id"]
    if base is None:
        for j, s in enumerate(states):
            if s != "QA" and sufs[j] is not None:
                base, base_id = sufs[j], rs[j]["cohort_id"]
                break
    return review, base, rs[i]["cohort_id"] if review is not None else None, base_id


def gate(pending_rows, runs):
    by_db = {}
    for r in runs:
        by_db.setdefault(r["database"], []).append(r)
    out = {}
    for row in pending_rows:
        key = (row["Database"], row["Schema"])
        if key in out:
            continue
        rs = ordered(by_db.get(row["Database"], []))
        newest = rs[0]["cohort_id"] if rs else None
        previous = rs[1]["cohort_id"] if len(rs) > 1 else None
        if not rs:
            out[key] = ("NO_METADATA", newest, previous, None, None)
        elif strip(rs[0]["status"]) != "QA":
            out[key] = ("SKIPPED_RELEASED", newest, previous, None, None)
        else:
            review, base, _, _ = release_pair(rs)
            outcome = "ERROR_SUFFIX" if review is None or base is None else "READY"
            out[key] = (outcome, newest, previous, review, base)
    return out
