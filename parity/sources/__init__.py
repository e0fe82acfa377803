"""Dataset readers (one ``read`` dispatching on a spec) and the output sinks."""
