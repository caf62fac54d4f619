SELECT * EXCLUDE (matching) FROM trends WHERE matching = 'relabelled'
