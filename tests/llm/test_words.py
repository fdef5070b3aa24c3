"""Test tokenizer caching across tasks on the same worker."""

from pyspark import cloudpickle

from tickloom.llm import frames, queries, words


def test_tokenizer_cache_is_shared_across_separately_deserialized_tasks():
    byte_vocab, packing_vocab = map(
        frames.read_vocabulary, (queries.BYTE_VOCABULARY, queries.PACKING_VOCABULARY)
    )
    loader_a, loader_b = (
        cloudpickle.loads(cloudpickle.dumps(words._load_tokenizer)) for _ in range(2)
    )
    assert loader_a.__globals__ is not loader_b.__globals__
    assert loader_a(byte_vocab) is loader_b(byte_vocab) and loader_a(
        byte_vocab
    ) is not loader_b(packing_vocab)
