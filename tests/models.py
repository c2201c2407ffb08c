"""Sequential row-by-row models of the loads, used as brute-force references."""

from __future__ import annotations

import os

import pandas as pd

FOLD = str.maketrans("ÄÖÕÜŠŽ", "AOOUSZ")


def fold(s):
    if s is None or (isinstance(s, float) and pd.isna(s)):
        return None
    return s.rstrip(" ").upper().translate(FOLD)


def read(root, name) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _nn(v):
    return v is not None and not (isinstance(v, float) and pd.isna(v)) and v is not pd.NaT


def _rows(df):
    df = df.drop_duplicates("seq").sort_values("seq")
    return [dict(zip(df.columns, r)) for r in df.astype(object).itertuples(index=False)]


def signups(root):
    users = read(root, "users")
    tu = {fold(x) for x in users.username if _nn(x)}
    te = {fold(x) for x in users.email if _nn(x)}
    nxt = int(users.user_id.max()) + 1 if len(users) else 1
    acc, rej = {}, {}
    for r in _rows(read(root, "user_signups")):
        u, e, p, ph = r["username"], r["email"], r["password_hash"], r["phone_number"]
        valid = (_nn(u) and _nn(e) and _nn(p) and _nn(r["created_at"])
                 and len(u) <= 50 and len(e) <= 100 and len(p) <= 255
                 and (not _nn(ph) or len(ph) <= 20)
                 and not (fold(u) == "" and fold(e) == ""))
        if not valid:
            rej[r["seq"]] = "invalid"
        elif fold(u) in tu:
            rej[r["seq"]] = "username_taken"
        elif fold(e) in te:
            rej[r["seq"]] = "email_taken"
        else:
            acc[r["seq"]] = nxt
            nxt += 1
            tu.add(fold(u))
            te.add(fold(e))
    return acc, rej


def uploads(root):
    images = read(root, "property_images")
    known = set(read(root, "properties").property_id.dropna().astype(int))
    slots = {(a, b) for a, b in zip(images.property_id, images.img_order) if _nn(a) and _nn(b)}
    same_url = lambda u: u.rstrip(" ").upper()
    urls = {(a, same_url(b)) for a, b in zip(images.property_id, images.img_url) if _nn(a) and _nn(b)}
    nxt = int(images.img_id.max()) + 1 if len(images) else 1
    acc, rej = {}, {}
    for r in _rows(read(root, "image_uploads")):
        pid, url, order, alt = r["property_id"], r["img_url"], r["img_order"], r["alt_text"]
        valid = (_nn(pid) and _nn(url) and _nn(order) and order > 0 and len(url) <= 255
                 and (not _nn(alt) or len(alt) <= 255) and int(pid) in known)
        if not valid:
            rej[r["seq"]] = "invalid"
        elif (pid, order) in slots:
            rej[r["seq"]] = "slot_taken"
        elif (pid, same_url(url)) in urls:
            rej[r["seq"]] = "url_taken"
        else:
            acc[r["seq"]] = nxt
            nxt += 1
            slots.add((pid, order))
            urls.add((pid, same_url(url)))
    return acc, rej


def clicks(root):
    favs = read(root, "favorites")
    pairs = set(zip(favs.user_id, favs.property_id))
    nxt = int(favs.favorite_id.max()) + 1 if len(favs) else 1
    acc = {}
    for r in _rows(read(root, "favorite_clicks")):
        pair = (r["user_id"], r["property_id"])
        if pair not in pairs:
            pairs.add(pair)
            acc[r["seq"]] = nxt
            nxt += 1
    return acc
