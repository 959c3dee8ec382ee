'\[EN: [^\[\]]+\]\n?'
