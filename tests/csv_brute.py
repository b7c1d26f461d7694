"""A plain character-by-character reader of the export CSV, used to check the Spark parse."""

from __future__ import annotations


def records(text: str):
    """Yield (fields, raw) per record; fields are (value, was_quoted)."""
    i, n = 0, len(text)
    while i < n:
        start = i
        fields = []
        while True:
            while i < n and text[i] in " \t":
                i += 1
            if i < n and text[i] == '"':
                i += 1
                buf = []
                while i < n:
                    if text[i] == '"':
                        if i + 1 < n and text[i + 1] == '"':
                            buf.append('"')
                            i += 2
                            continue
                        i += 1
                        break
                    buf.append(text[i])
                    i += 1
                while i < n and text[i] not in ",\n":
                    i += 1
                fields.append(("".join(buf), True))
            else:
                j = i
                while i < n and text[i] not in ",\n":
                    i += 1
                fields.append((text[j:i].strip(" \t"), False))
            if i < n and text[i] == ",":
                i += 1
                continue
            i += 1  # newline or end
            break
        raw = text[start:i].rstrip("\n")
        if raw.strip() == "":
            continue
        yield fields, raw


def parse_reviews(text: str, types: dict[str, type], columns: list[str]):
    """(good rows, bad raw records) after the header, by the rules of the export format."""
    good, bad = [], []
    it = records(text)
    next(it, None)
    for fields, raw in it:
        if len(fields) != len(columns):
            bad.append(raw)
            continue
        row, ok = [], True
        for (value, quoted), name in zip(fields, columns):
            if value == "NA" or value == "":
                row.append(None)
                continue
            kind = types[name]
            try:
                if kind is int:
                    row.append(int(value))
                elif kind is float:
                    row.append(float(value))
                else:
                    row.append(value)
            except ValueError:
                ok = False
                break
        (good if ok else bad).append(tuple(row) if ok else raw)
    return good, bad
