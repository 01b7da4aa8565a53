len(list_filter(terms, lambda term: contains(lower(query), term))) > 0
