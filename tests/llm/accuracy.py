"""How well document scores match labels that the models never saw."""


def held_out_figures(scored, labels, column):
    """(balanced accuracy, area under the ROC curve) on held-out documents."""
    known = {r["doc_id"]: r[column] for r in labels.collect() if r[column] is not None}
    rows = [(r.score, r.predicted, known[r.doc_id]) for r in scored.collect() if r.held_out and r.doc_id in known]
    by = {k: [r for r in rows if r[2] == k] for k in (0, 1)}
    accuracy = sum(sum(r[1] == k for r in by[k]) / len(by[k]) for k in (0, 1)) / 2
    wins = sum((a[0] > b[0]) + (a[0] == b[0]) / 2 for a in by[1] for b in by[0])
    return accuracy, wins / (len(by[0]) * len(by[1]))
