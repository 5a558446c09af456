"""Source data: post and vote schemas, delivery readers and file listings."""
