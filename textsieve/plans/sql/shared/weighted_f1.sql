(
        coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0) * (tn + fp)
        + coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) * (tp + fn)
    ) / nullif(tn + fp + fn + tp, 0)
