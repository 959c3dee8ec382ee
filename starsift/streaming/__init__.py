"""Tables that Structured Streaming keeps up to date as files land.

Review edits and call logs can arrive very late, and late data must never be dropped. These streams
therefore use no watermarks, and keep no Spark state, which would grow unbounded without one.
State is persisted in tables instead, and each micro-batch looks up only its own keys.
"""
