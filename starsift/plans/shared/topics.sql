['Advertisement', 'Watching Experience', 'Package', 'Technical', 'Network', 'Others']
