"""Expected user-facing messages and model prompts, defined separately from the library to catch accidental changes."""

NO_ANSWER = "I couldn't find the answer in the provided documents."
AGENT_REFUSAL = "I don't have information about this topic in my document corpus."
STEP_LIMIT_REACHED = "Max iterations reached. Stopping."
NO_HITS = (
    "No relevant documents found above similarity threshold ({threshold}). "
    "The query may be outside the scope of the available documents."
)
TOOL_HIT_TEMPLATE = "\n[Source {rank}] (Score: {score}) - {file}\n{chunk}"
SCORED_SOURCE_TEMPLATE = "Source {rank} (Score: {score})\n{chunk}"
PLAIN_SOURCE_TEMPLATE = "Source {rank}\n{chunk}"
CITATION_TEMPLATE = "{rank}. {file} (Score: {score})"

CLEANING_PROMPT = (
    "\nYou are a helpful assistant. "
    "Given a JSON object representing a parsed document (with pages, elements, and metadata), "
    "convert the content into clean, readable markdown. "
    'Use "== page ==" to separate each page. '
    "Preserve important structure such as headers, tables, and captions. "
    "Do not include any JSON or code blocks in the output—just the clean markdown text.\n\nJSON:\n\n"
)

SCORED_PROMPT = (
    "You are an expert AI assistant.\n\n"
    "Use ONLY the information provided in the context below to answer the user's question.\n\n"
    "Rules:\n- Answer only from the provided context.\n- Do not make up information.\n"
    f'- If the answer is not available in the context, reply: "{NO_ANSWER}"\n'
    "- Keep the answer clear, concise, and professional.\n- Use bullet points whenever appropriate.\n\n"
    "Context:\n{context}\n\nQuestion:\n{question}\n\nAnswer:"
)
PLAIN_PROMPT = "\n" + SCORED_PROMPT.replace("reply: ", "reply:\n  ") + "\n"

SYSTEM_PROMPT = (
    "\nYou are an AI assistant with document search access.\n\n"
    "Workflow:\n1. Use search_documents to find relevant information\n"
    "2. Generate answers based ONLY on retrieved documents\n3. Search multiple times if needed\n"
    f'4. If no relevant documents are found (tool returns threshold message), respond: "{AGENT_REFUSAL}"\n'
    "5. NEVER use your pre-trained knowledge - only use information from documents\n"
)
