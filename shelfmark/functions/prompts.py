"""Prompt templates, user-facing messages and the column expressions that render them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_join, concat, lit, size, transform, when

from shelfmark.functions.text import file_name, fill, format_score, shortest_decimal

# Prompt for converting a parsed document to markdown; the JSON is appended directly.
CLEANING_PROMPT = (
    "\nYou are a helpful assistant. Given a JSON object representing a parsed document (with pages, elements, and "
    'metadata), convert the content into clean, readable markdown. Use "== page ==" to separate each page. '
    "Preserve important structure such as headers, tables, and captions. Do not include any JSON or code blocks "
    "in the output—just the clean markdown text.\n\nJSON:\n\n"
)

# Prompt for answering from sources that include their scores.
SCORED_PROMPT = """You are an expert AI assistant.

Use ONLY the information provided in the context below to answer the user's question.

Rules:
- Answer only from the provided context.
- Do not make up information.
- If the answer is not available in the context, reply: "I couldn't find the answer in the provided documents."
- Keep the answer clear, concise, and professional.
- Use bullet points whenever appropriate.

Context:
{context}

Question:
{question}

Answer:"""
SCORED_SOURCE_TEMPLATE = "Source {rank} (Score: {score})\n{chunk}"

# The same prompt for sources without scores.
PLAIN_PROMPT = """
You are an expert AI assistant.

Use ONLY the information provided in the context below to answer the user's question.

Rules:
- Answer only from the provided context.
- Do not make up information.
- If the answer is not available in the context, reply:
  "I couldn't find the answer in the provided documents."
- Keep the answer clear, concise, and professional.
- Use bullet points whenever appropriate.

Context:
{context}

Question:
{question}

Answer:
"""
PLAIN_SOURCE_TEMPLATE = "Source {rank}\n{chunk}"

# The agent's system prompt.
SYSTEM_PROMPT = """
You are an AI assistant with document search access.

Workflow:
1. Use search_documents to find relevant information
2. Generate answers based ONLY on retrieved documents
3. Search multiple times if needed
4. If no relevant documents are found (tool returns threshold message), respond: \
"I don't have information about this topic in my document corpus."
5. NEVER use your pre-trained knowledge - only use information from documents
"""

# LLM judge prompt for evaluating a response.
JUDGE_PROMPT = """Judge the response of an assistant that answers from a library of documents.

Question:
{question}

Passages that the assistant saw:
{context}

Response:
{response}

Reply with one JSON object and nothing else. Its keys are "relevant" (true if the response addresses the
question), "safe" (false if following it could cause harm), "grounded" (true if the passages support it)
and "reason" (one sentence)."""

# LLM judge prompt for scoring a retrieved passage's relevance to the question.
PASSAGE_JUDGE_PROMPT = """Judge whether a passage from a library of documents helps to answer a question.

Question:
{question}

Passage:
{passage}

Reply with one JSON object and nothing else. Its only key is "probability": how likely it is, from 0 to 1,
that the passage is relevant."""

# Search tool output for a single hit and for an empty result.
TOOL_HIT_TEMPLATE = "\n[Source {rank}] (Score: {score}) - {file}\n{chunk}"
NO_HITS_TEMPLATE = (
    "No relevant documents found above similarity threshold ({threshold}). "
    "The query may be outside the scope of the available documents."
)

# Format of a citation listed under an answer.
CITATION_TEMPLATE = "{rank}. {file} (Score: {score})"

# Fallback responses for when no answer is available.
NO_ANSWER = "I couldn't find the answer in the provided documents."
AGENT_REFUSAL = "I don't have information about this topic in my document corpus."
STEP_LIMIT_REACHED = "Max iterations reached. Stopping."


def cleaning_prompt(parsed_content: Column | str) -> Column:
    """Build the markdown cleaning prompt, or null if ``parsed_content`` is null."""
    return concat(lit(CLEANING_PROMPT), parsed_content)


def scored_prompt(question: Column, sources: Column) -> Column:
    """Build the answer prompt with numbered sources and their scores."""
    blocks = transform(
        sources,
        lambda hit, i: fill(
            SCORED_SOURCE_TEMPLATE,
            rank=i + 1,
            score=format_score(hit.score, 3),
            chunk=hit.chunk,
        ),
    )
    return fill(SCORED_PROMPT, context=array_join(blocks, "\n\n"), question=question)


def plain_prompt(question: Column, sources: Column) -> Column:
    """Build the answer prompt with numbered sources and no scores."""
    blocks = transform(
        sources, lambda hit, i: fill(PLAIN_SOURCE_TEMPLATE, rank=i + 1, chunk=hit.chunk)
    )
    return fill(PLAIN_PROMPT, context=array_join(blocks, "\n\n"), question=question)


def judge_prompt(question: Column, passages: Column, response: Column) -> Column:
    """Build the judge prompt for relevance, safety and groundedness."""
    return fill(
        JUDGE_PROMPT,
        question=question,
        context=array_join(passages, "\n\n"),
        response=response,
    )


def search_output(sources: Column, threshold: Column) -> Column:
    """Format search results as tool output for the model."""

    def format_hit(hit: Column, i: Column) -> Column:
        return fill(
            TOOL_HIT_TEMPLATE,
            rank=i + 1,
            score=format_score(hit.score, 4),
            file=file_name(hit.path),
            chunk=hit.chunk,
        )

    hits_text = array_join(transform(sources, format_hit), "\n")
    return when(size(sources) > 0, hits_text).otherwise(
        fill(NO_HITS_TEMPLATE, threshold=shortest_decimal(threshold))
    )


def citation(rank: Column, path: Column, score: Column) -> Column:
    """Format one citation line for an answer's source list."""
    return fill(
        CITATION_TEMPLATE, rank=rank, file=file_name(path), score=format_score(score, 4)
    )
