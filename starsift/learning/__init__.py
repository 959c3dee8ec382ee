"""Models trained on stored reviews: text classifiers, complaint themes and a volume forecast."""
