SELECT contribution_id, label AS raw_label, ${label_class} AS label FROM contributions
