"""Text scoring with a hierarchical Pitman-Yor language model (Teh 2006) fitted to the whole corpus.

The model uses the Chinese restaurant process representation. Each context word has a restaurant whose
customers are the tokens that follow it. Each table is labelled with one word and adds one customer to a
parent restaurant shared by all contexts. The parent's base distribution is uniform over the vocabulary
plus one unknown token.

Neither the vocabulary nor the bigrams need to fit on one machine: ``layout`` partitions them into shards,
``gibbs`` samples table assignments using the samplers in ``seating``, and ``scoring`` routes each token to
its shard.
"""
